SELECT *
FROM timed_readings
QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY obs_id DESC) = 1
