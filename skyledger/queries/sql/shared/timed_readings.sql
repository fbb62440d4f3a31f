SELECT * FROM parsed_readings WHERE station_id IS NOT NULL AND instant IS NOT NULL
