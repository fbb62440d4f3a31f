SELECT
    row_number() OVER (ORDER BY instant NULLS LAST, obs_id) AS position,
    obs_id,
    station_id,
    instant
FROM parsed_readings
