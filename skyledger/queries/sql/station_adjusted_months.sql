WITH RECURSIVE cells AS (
    SELECT area, station_id, strftime(instant, '%Y-%m') AS month, avg(temperature_c) AS mean
    FROM temperature_readings JOIN weather_stations USING (station_id)
    WHERE area IS NOT NULL
    GROUP BY ALL
),
fitting AS (
    SELECT *, 0::DOUBLE AS station_offset, 1 AS pass FROM cells
    UNION ALL
    SELECT area, station_id, month, mean, avg(mean - level) OVER (PARTITION BY station_id), pass + 1
    FROM (SELECT *, avg(mean - station_offset) OVER (PARTITION BY area, month) AS level FROM fitting)
    WHERE pass < 10
)
SELECT
    area,
    month,
    count(*) AS stations,
    avg(mean) AS plain_c,
    avg(mean - station_offset) AS adjusted_c
FROM fitting
WHERE pass = 10
GROUP BY ALL
