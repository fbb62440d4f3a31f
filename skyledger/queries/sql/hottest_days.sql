SELECT
    station_id,
    year(day)::INT AS year,
    (row_number() OVER (PARTITION BY station_id, year(day) ORDER BY highest DESC, day))::INT
        AS day_rank,
    day,
    highest AS max_temperature_c,
    peak_instant
FROM temperature_days
QUALIFY day_rank <= 5
