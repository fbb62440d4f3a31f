SELECT
    station_id,
    clock::DATE AS local_day,
    count(*) AS readings,
    count(DISTINCT offset_minutes) AS offsets,
    min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c,
    avg(temperature_c) AS avg_temperature_c
FROM valid_readings
GROUP BY ALL
