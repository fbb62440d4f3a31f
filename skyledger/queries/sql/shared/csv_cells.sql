-- One row per record and distinct header of its file, with the field as it was written.
WITH headers AS (
    SELECT delivery_id, fields AS names, unnest(list_distinct(fields)) AS header
    FROM csv_lines
    WHERE line_no = 1
)
SELECT delivery_id, line_no, header, fields[list_position(names, header)] AS field
FROM headers LEFT JOIN (FROM csv_lines WHERE line_no > 1) USING (delivery_id)
