SELECT unnest(generate_series(min(instant)::DATE, max(instant)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM parsed_readings
