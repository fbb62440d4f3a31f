WITH cells AS (
    SELECT
        *,
        coalesce(
            value,
            median(value) OVER (PARTITION BY measure, station_id, month(instant)),
            median(value) OVER (PARTITION BY measure, station_id),
            median(value) OVER (PARTITION BY measure)
        ) AS filled
    FROM valid_readings
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, visibility_km, pressure_millibars
    ))
)
SELECT
    station_id,
    instant,
    max(filled) FILTER (measure = 'temperature_c') AS temperature_c,
    max(filled) FILTER (measure = 'apparent_temperature_c') AS apparent_temperature_c,
    max(filled) FILTER (measure = 'humidity') AS humidity,
    max(filled) FILTER (measure = 'wind_speed_kmh') AS wind_speed_kmh,
    max(filled) FILTER (measure = 'visibility_km') AS visibility_km,
    max(filled) FILTER (measure = 'pressure_millibars') AS pressure_millibars,
    (count(filled) - count(value))::INT AS filled_values
FROM cells
GROUP BY ALL
