SELECT * FROM revised_readings
