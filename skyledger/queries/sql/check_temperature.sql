SELECT
    count(*) AS checked_rows,
    count(*) FILTER (temperature_c < -80 OR temperature_c > 80) AS temperature_rows,
    if(temperature_rows > 0, 'temperature', NULL) AS first_failure
FROM daily_rows
WHERE scope = 'all'
