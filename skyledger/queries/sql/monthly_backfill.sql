SELECT *, month IN (
    SELECT strftime(instant, '%Y-%m') FROM usable_revisions WHERE issued_at >= '2024-07-01'
) AS rewritten
FROM (
    SELECT
        station_id,
        strftime(instant, '%Y-%m') AS month,
        count(*) AS readings,
        avg(temperature_c) FILTER (temperature_c BETWEEN -80 AND 80) AS avg_temperature_c,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 1) AS avg_humidity
    FROM revised_readings
    GROUP BY ALL
)
