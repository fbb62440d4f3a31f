SELECT * EXCLUDE (avg_temperature_c, avg_humidity, avg_wind_speed_kmh) FROM unfilled_days
