SELECT
    station_id,
    month(clock)::INT AS local_month,
    hour(clock)::INT AS local_hour,
    count(*) AS readings,
    avg(temperature_c) AS avg_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh,
    count(*) FILTER (visibility_km < 1) / nullif(count(visibility_km), 0) AS fog_share
FROM valid_readings
GROUP BY ALL
