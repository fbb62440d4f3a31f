WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id, measure ORDER BY instant)
            - row_number() OVER (PARTITION BY station_id, measure, value ORDER BY instant) AS run
    FROM current_readings
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature_c, pressure_millibars))
)
SELECT
    station_id,
    measure,
    min(instant) AS run_start,
    max(instant) AS run_end,
    value AS stuck_value,
    count(*) AS readings
FROM numbered
WHERE value IS NOT NULL
GROUP BY station_id, measure, value, run
HAVING count(*) >= 6
