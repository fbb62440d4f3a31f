SELECT
    measure AS column_name,
    count(value) AS value_count,
    count(obs_id) - count(value) AS missing_count,
    median(value) AS median_value,
    NULL::VARCHAR AS mode_value
FROM measure_names LEFT JOIN measure_cells USING (measure)
GROUP BY measure
UNION ALL
SELECT
    'precip_type',
    count(precip_type),
    count(*) - count(precip_type),
    NULL,
    (SELECT precip_type FROM fill_values WHERE scope = 'all')
FROM parsed_readings
