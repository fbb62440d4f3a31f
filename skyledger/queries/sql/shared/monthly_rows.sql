WITH dated AS (
    SELECT *, year(instant)::INT AS year, month(instant)::INT AS month
    FROM cleaned_readings
    WHERE instant IS NOT NULL
),
weighed AS (
    SELECT *, count(precip_type) OVER (PARTITION BY scope, owner, year, month, precip_type) AS votes
    FROM dated
)
SELECT
    scope,
    owner,
    year,
    month,
    avg(temperature_c) AS avg_temperature_c,
    avg(apparent_temperature_c) AS avg_apparent_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(visibility_km) AS avg_visibility_km,
    avg(pressure_millibars) AS avg_pressure_millibars,
    first(precip_type ORDER BY votes DESC, precip_type) AS mode_precip_type,
    count(*) AS readings
FROM weighed
GROUP BY ALL
