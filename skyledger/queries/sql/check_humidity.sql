SELECT
    count(*) AS checked_rows,
    count(*) FILTER (humidity < 0 OR humidity > 1) AS humidity_rows,
    if(humidity_rows > 0, 'humidity', NULL) AS first_failure
FROM daily_rows
WHERE scope = 'all'
