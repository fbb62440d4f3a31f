SELECT station_id, instant, obs_id, temperature_c
FROM current_readings
WHERE temperature_c BETWEEN -80 AND 80
