SELECT DISTINCT
    station_id,
    instant,
    precip_type,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars
FROM timed_readings
