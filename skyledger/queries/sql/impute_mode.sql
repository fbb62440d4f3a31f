SELECT obs_id, precip_type FROM cleaned_readings WHERE scope = 'all'
