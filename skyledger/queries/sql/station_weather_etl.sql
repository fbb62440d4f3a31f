SELECT owner AS station_id, * EXCLUDE (scope, owner)
FROM daily_rows
WHERE scope = 'station'
QUALIFY NOT bool_or(
    precip_type IS NULL
    OR temperature_c IS NULL
    OR apparent_temperature_c IS NULL
    OR humidity IS NULL
    OR wind_speed_kmh IS NULL
    OR visibility_km IS NULL
    OR pressure_millibars IS NULL
    OR temperature_c NOT BETWEEN -80 AND 80
    OR humidity NOT BETWEEN 0 AND 1
) OVER (PARTITION BY owner)
