SELECT row_number() OVER (ORDER BY load_no, day, station_id) AS id, *
FROM (
    SELECT
        if(received_at < '2024-01-01', 1, 2) AS load_no,
        instant::DATE AS day,
        station_id,
        count(*) AS readings
    FROM timed_readings
    GROUP BY ALL
)
