SELECT
    obs_id,
    instant AS formatted_date,
    wind_speed_kmh,
    strftime(instant, '%Y-%m') AS month,
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE wind_speed_kmh <= up_to) AS wind_strength
FROM weather_readings LEFT JOIN written_times USING (formatted_date)
