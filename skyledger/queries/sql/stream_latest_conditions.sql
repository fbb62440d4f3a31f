SELECT
    station_id,
    instant,
    obs_id,
    precip_type,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars,
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE wind_speed_kmh <= up_to) AS wind_strength
FROM timed_readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY instant DESC, obs_id DESC) = 1
