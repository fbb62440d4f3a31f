WITH delays AS (
    SELECT station_id, instant, (epoch_us(min(received_at)) - epoch_us(instant)) / 1e6 AS delay
    FROM timed_readings
    GROUP BY station_id, instant
)
SELECT
    station_id,
    strftime(instant, '%Y-%m') AS month,
    count(*) AS reports,
    max(if(interval_minutes > 0, day(last_day(instant)) * 1440 / interval_minutes, NULL))
        AS expected,
    reports / expected AS completeness,
    count(*) FILTER (delay > 3600) AS late_reports,
    median(delay) AS median_delay_seconds
FROM delays JOIN weather_stations USING (station_id)
GROUP BY station_id, month
