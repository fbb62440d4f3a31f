WITH cells AS (
    FROM valid_readings
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, visibility_km, pressure_millibars
    ))
)
SELECT
    station_id,
    a.measure AS measure_a,
    b.measure AS measure_b,
    count(a.value + b.value) AS pairs,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM cells AS a JOIN cells AS b USING (station_id, instant)
WHERE a.measure < b.measure
GROUP BY station_id, a.measure, b.measure
