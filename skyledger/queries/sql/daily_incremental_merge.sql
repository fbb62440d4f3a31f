SELECT
    station_id,
    instant::DATE AS day,
    count(*) AS readings,
    max(obs_id) AS last_obs_id,
    avg(temperature_c) AS avg_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM valid_readings
GROUP BY ALL
