SELECT
    obs_id,
    station_id,
    instant AS formatted_date,
    precip_type,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars,
    wind_bearing_deg,
    remarks,
    received_at,
    wind_strength
FROM cleaned_readings
WHERE scope = 'all'
