WITH times AS (
    SELECT *, coalesce(formatted_date IN (FROM missing_tokens), true) AS absent
    FROM parsed_readings
    WHERE station_id IS NOT NULL
)
SELECT
    station_id,
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) FILTER (absent) AS null_times,
    count(*) FILTER (NOT absent AND instant IS NULL) AS bad_times,
    bad_times = 0 AS accepted,
    if(accepted, min(instant), NULL) AS first_instant,
    if(accepted, max(instant), NULL) AS last_instant
FROM times
GROUP BY station_id, received_day
