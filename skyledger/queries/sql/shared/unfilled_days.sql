SELECT
    instant::DATE AS day,
    first(precip_type ORDER BY precip_type IS NULL, instant, obs_id)
        AS precip_type,
    first(temperature_c ORDER BY temperature_c IS NULL, instant, obs_id)
        AS temperature_c,
    first(apparent_temperature_c ORDER BY apparent_temperature_c IS NULL, instant, obs_id)
        AS apparent_temperature_c,
    first(humidity ORDER BY humidity IS NULL, instant, obs_id)
        AS humidity,
    first(wind_speed_kmh ORDER BY wind_speed_kmh IS NULL, instant, obs_id)
        AS wind_speed_kmh,
    first(visibility_km ORDER BY visibility_km IS NULL, instant, obs_id)
        AS visibility_km,
    first(pressure_millibars ORDER BY pressure_millibars IS NULL, instant, obs_id)
        AS pressure_millibars,
    avg(temperature_c) AS avg_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM parsed_readings
WHERE instant IS NOT NULL
GROUP BY ALL
