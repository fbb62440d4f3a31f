SELECT
    station_id,
    instant::DATE AS day,
    avg(temperature_c) AS mean,
    min(temperature_c) AS lowest,
    max(temperature_c) AS highest,
    first(instant ORDER BY temperature_c DESC, instant) AS peak_instant
FROM temperature_readings
GROUP BY ALL
