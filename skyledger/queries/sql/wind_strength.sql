SELECT
    obs_id,
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE wind_speed_kmh <= up_to) AS wind_strength
FROM parsed_readings
