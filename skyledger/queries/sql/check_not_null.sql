SELECT
    count(*) AS checked_rows,
    count(*) FILTER (
        precip_type IS NULL
        OR temperature_c IS NULL
        OR apparent_temperature_c IS NULL
        OR humidity IS NULL
        OR wind_speed_kmh IS NULL
        OR visibility_km IS NULL
        OR pressure_millibars IS NULL
        OR wind_strength IS NULL
        OR avg_temperature_c IS NULL
        OR avg_humidity IS NULL
        OR avg_wind_speed_kmh IS NULL
    ) AS missing_rows,
    if(missing_rows > 0, 'missing', NULL) AS first_failure
FROM daily_rows
WHERE scope = 'all'
