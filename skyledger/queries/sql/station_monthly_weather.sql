WITH dated AS (
    SELECT *, strftime(instant, '%Y-%m') AS month FROM valid_readings
),
weighed AS (
    SELECT *, count(precip_type) OVER (PARTITION BY station_id, month, precip_type) AS votes
    FROM dated
)
SELECT
    station_id,
    month,
    count(*) AS readings,
    avg(temperature_c) AS avg_temperature_c,
    avg(apparent_temperature_c) AS avg_apparent_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(visibility_km) AS avg_visibility_km,
    avg(pressure_millibars) AS avg_pressure_millibars,
    first(precip_type ORDER BY votes DESC, precip_type) AS mode_precip_type
FROM weighed
GROUP BY ALL
