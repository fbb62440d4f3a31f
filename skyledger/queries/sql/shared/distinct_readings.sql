SELECT
    min(obs_id) AS obs_id,
    station_id,
    instant,
    precip_type,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars,
    if(isnan(wind_bearing_deg), NULL, wind_bearing_deg) AS wind_bearing_deg,
    remarks,
    count(*) AS copies
FROM parsed_readings
GROUP BY ALL
