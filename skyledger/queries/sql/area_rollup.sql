WITH placed AS (
    SELECT
        coalesce(area, 'unknown') AS area,
        year(instant)::INT AS year,
        month(instant)::INT AS month,
        station_id,
        temperature_c
    FROM temperature_readings LEFT JOIN weather_stations USING (station_id)
)
SELECT
    CASE grouping(area, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'area' ELSE 'all'
    END AS grain,
    area,
    year,
    month,
    count(*) AS readings,
    count(DISTINCT station_id) AS stations,
    avg(temperature_c) AS avg_temperature_c,
    min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c
FROM placed
GROUP BY ROLLUP (area, year, month)
HAVING count(*) > 0
