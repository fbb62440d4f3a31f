SELECT obs_id, station_id, instant, measure, value
FROM parsed_readings
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_c, apparent_temperature_c, humidity,
    wind_speed_kmh, visibility_km, pressure_millibars
))
