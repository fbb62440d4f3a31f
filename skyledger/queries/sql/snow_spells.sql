WITH weighed AS (
    SELECT
        *,
        instant::DATE AS day,
        count(precip_type) OVER (PARTITION BY station_id, instant::DATE, precip_type) AS votes
    FROM valid_readings
),
snow_days AS (
    SELECT station_id, day, min(temperature_c) AS lowest
    FROM weighed
    GROUP BY ALL
    HAVING first(precip_type ORDER BY votes DESC, precip_type) = 'snow'
)
SELECT
    station_id,
    min(day) AS start_day,
    max(day) AS end_day,
    count(*) AS days,
    min(lowest) AS min_temperature_c
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS run
    FROM snow_days
)
GROUP BY station_id, run
