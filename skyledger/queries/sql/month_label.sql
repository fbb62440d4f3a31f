SELECT obs_id, strftime(instant, '%Y-%m') AS month FROM parsed_readings
