-- The sets of rows that are cleaned, each with fill values of its own.
SELECT 'all' AS scope, 0::BIGINT AS owner, * FROM parsed_readings
UNION ALL BY NAME
SELECT 'distinct' AS scope, 0 AS owner, * FROM distinct_readings
UNION ALL BY NAME
SELECT 'early' AS scope, 0 AS owner, * FROM parsed_readings WHERE received_at < '2024-01-01'
UNION ALL BY NAME
SELECT 'station' AS scope, station_id AS owner, * FROM parsed_readings WHERE station_id IS NOT NULL
