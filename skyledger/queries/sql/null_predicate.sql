SELECT
    obs_id,
    precip_type IS NULL
        OR temperature_c IS NULL
        OR apparent_temperature_c IS NULL
        OR humidity IS NULL
        OR wind_speed_kmh IS NULL
        OR visibility_km IS NULL
        OR pressure_millibars IS NULL AS has_gap
FROM parsed_readings
