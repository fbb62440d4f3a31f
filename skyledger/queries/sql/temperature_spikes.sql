SELECT
    station_id,
    instant,
    obs_id,
    temperature_c,
    lag(temperature_c) OVER along AS previous_c,
    lead(temperature_c) OVER along AS next_c
FROM temperature_readings
WINDOW along AS (PARTITION BY station_id ORDER BY instant)
QUALIFY lag(instant) OVER along >= instant - INTERVAL 3 HOUR
    AND lead(instant) OVER along <= instant + INTERVAL 3 HOUR
    AND (
        temperature_c - greatest(previous_c, next_c) >= 8
        OR least(previous_c, next_c) - temperature_c >= 8
    )
