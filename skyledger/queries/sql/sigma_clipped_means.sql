WITH RECURSIVE clipping AS (
    SELECT station_id, strftime(instant, '%Y-%m') AS month, measure, value, 0 AS pass
    FROM current_readings
    UNPIVOT (value FOR measure IN (temperature_c, pressure_millibars))
    UNION ALL
    SELECT station_id, month, measure, value, pass + 1
    FROM (
        SELECT
            *,
            abs(value - avg(value) OVER series) > 3 * stddev_pop(value) OVER series + 1e-6 AS stray
        FROM clipping
        WINDOW series AS (PARTITION BY station_id, month, measure)
    )
    QUALIFY bool_or(stray) OVER (PARTITION BY station_id, month, measure) AND NOT stray
),
passes AS (
    SELECT station_id, month, measure, pass, count(*) AS n, avg(value) AS mean
    FROM clipping
    GROUP BY ALL
)
SELECT
    station_id,
    month,
    measure,
    min(n) AS kept,
    max(n) - min(n) AS removed,
    max(pass) AS rounds,
    arg_max(mean, pass) AS clipped_mean
FROM passes
GROUP BY ALL
