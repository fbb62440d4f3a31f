SELECT obs_id, instant::DATE AS day FROM parsed_readings
