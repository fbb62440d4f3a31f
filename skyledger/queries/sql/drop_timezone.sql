SELECT obs_id, instant FROM parsed_readings
