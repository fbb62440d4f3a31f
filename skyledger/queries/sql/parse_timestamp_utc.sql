SELECT obs_id, formatted_date, epoch_ms(instant) AS unix_millis FROM parsed_readings
