WITH pairs AS (
    SELECT *, lead(instant) OVER along AS next_instant, lead(temperature_c) OVER along AS next_c
    FROM temperature_readings
    WINDOW along AS (PARTITION BY station_id ORDER BY instant)
),
hours AS (
    SELECT *, date_trunc('hour', instant) + to_hours(unnest(range(1, 7))) AS hour_start
    FROM pairs
    WHERE next_instant <= instant + INTERVAL 6 HOUR
)
SELECT station_id, instant AS hour_start, temperature_c, false AS interpolated
FROM temperature_readings
WHERE instant = date_trunc('hour', instant)
UNION ALL
SELECT
    station_id,
    hour_start,
    temperature_c + (next_c - temperature_c)
        * (epoch_us(hour_start) - epoch_us(instant)) / (epoch_us(next_instant) - epoch_us(instant)),
    true
FROM hours
WHERE hour_start < next_instant
