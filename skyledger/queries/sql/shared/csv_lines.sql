-- The fields of every non-empty line of the plain files; line 1 is the header.
WITH files AS (
    SELECT
        delivery_id,
        list_filter(
            regexp_extract_all(
                regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                '((?:"[^"]*"|[^"\n])*?)\r?\n',
                1
            ),
            lambda line: line <> ''
        ) AS lines
    FROM weather_csv_files
)
SELECT
    delivery_id,
    line_no,
    list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT delivery_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
)
