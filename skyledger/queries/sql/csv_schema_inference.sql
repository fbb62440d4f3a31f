WITH present AS (
    SELECT *, if(field IN (FROM missing_tokens), NULL, field) AS value FROM csv_cells
),
per_file AS (
    SELECT
        header,
        CASE
            WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(line_no) AS records,
        count(line_no) - count(value) AS missing_fields
    FROM present
    GROUP BY delivery_id, header
)
SELECT
    header,
    inferred_type,
    count(*) AS files,
    sum(records)::BIGINT AS records,
    sum(missing_fields)::BIGINT AS missing_fields
FROM per_file
GROUP BY ALL
