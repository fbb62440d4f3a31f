SELECT
    station_id,
    measure,
    count(*) AS row_count,
    count(*) - count(value) AS missing_count,
    count(*) FILTER (CASE measure
        WHEN 'temperature_c' THEN value < -80 OR value > 80
        WHEN 'humidity' THEN value < 0 OR value > 1
        WHEN 'wind_speed_kmh' THEN value < 0
        WHEN 'pressure_millibars' THEN value <= 0
    END) AS invalid_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM measure_cells
WHERE station_id IS NOT NULL
GROUP BY ALL
