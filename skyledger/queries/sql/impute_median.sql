SELECT
    obs_id,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars
FROM cleaned_readings
WHERE scope = 'all'
