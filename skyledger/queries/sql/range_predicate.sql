SELECT
    obs_id,
    coalesce(temperature_c < -80 OR temperature_c > 80, false) AS bad_temperature,
    coalesce(humidity < 0 OR humidity > 1, false) AS bad_humidity
FROM parsed_readings
