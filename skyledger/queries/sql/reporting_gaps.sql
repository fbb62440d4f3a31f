WITH steps AS (
    SELECT
        station_id,
        lag(instant) OVER (PARTITION BY station_id ORDER BY instant) AS gap_start,
        instant AS gap_end
    FROM current_readings
)
SELECT station_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 36e8 AS gap_hours
FROM steps LEFT JOIN weather_stations USING (station_id)
WHERE gap_end > gap_start + to_minutes(3 * if(interval_minutes > 0, interval_minutes::BIGINT, 60))
