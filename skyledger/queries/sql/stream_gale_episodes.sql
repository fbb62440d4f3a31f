WITH gales AS (
    SELECT station_id, instant, count(*) AS n, max(wind_speed_kmh) AS speed
    FROM timed_readings
    WHERE wind_speed_kmh > 61.6
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        instant > lag(instant) OVER (PARTITION BY station_id ORDER BY instant) + INTERVAL 3 HOUR
            AS after_lull
    FROM gales
),
numbered AS (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY station_id ORDER BY instant) AS run
    FROM marked
)
SELECT
    *,
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE peak_wind_kmh <= up_to) AS peak_strength
FROM (
    SELECT
        station_id,
        min(instant) AS episode_start,
        max(instant) AS episode_end,
        sum(n)::BIGINT AS readings,
        max(speed) AS peak_wind_kmh
    FROM numbered
    GROUP BY station_id, run
)
