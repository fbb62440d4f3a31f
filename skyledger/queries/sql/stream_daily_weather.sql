SELECT
    station_id,
    instant::DATE AS day,
    count(*) AS readings,
    first(temperature_c ORDER BY temperature_c IS NULL, instant, obs_id) AS temperature_c,
    avg(temperature_c) AS avg_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM timed_readings
WHERE received_at <= instant + INTERVAL 48 HOUR
GROUP BY ALL
