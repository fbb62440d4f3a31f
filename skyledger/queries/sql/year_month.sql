SELECT obs_id, year(instant)::INT AS year, month(instant)::INT AS month FROM parsed_readings
