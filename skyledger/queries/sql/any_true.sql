SELECT
    count(*) FILTER (
        precip_type IS NULL
        OR temperature_c IS NULL
        OR apparent_temperature_c IS NULL
        OR humidity IS NULL
        OR wind_speed_kmh IS NULL
        OR visibility_km IS NULL
        OR pressure_millibars IS NULL
    ) > 0 AS missing,
    count(*) FILTER (temperature_c < -80 OR temperature_c > 80) > 0 AS temperature,
    count(*) FILTER (humidity < 0 OR humidity > 1) > 0 AS humidity
FROM parsed_readings
