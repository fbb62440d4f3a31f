SELECT obs_id, precip_type FROM parsed_readings
