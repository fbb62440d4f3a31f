WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM parsed_readings LEFT JOIN weather_stations USING (station_id)
)
SELECT
    coalesce(area, 'unknown') AS area,
    window_start,
    count(*) AS readings,
    count(*) FILTER (instant IS NULL) AS bad_times,
    count(*) FILTER (temperature_c < -80 OR temperature_c > 80) AS bad_temperatures,
    count(*) FILTER (humidity < 0 OR humidity > 1) AS bad_humidities
FROM windowed
GROUP BY 1, 2
HAVING bad_times + bad_temperatures + bad_humidities > 0
