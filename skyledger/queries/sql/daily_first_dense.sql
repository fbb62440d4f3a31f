SELECT * EXCLUDE (avg_temperature_c, avg_humidity, avg_wind_speed_kmh)
FROM calendar_days LEFT JOIN unfilled_days USING (day)
