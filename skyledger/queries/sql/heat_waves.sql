WITH thresholds AS (
    SELECT station_id, list(highest ORDER BY highest)[(9 * count(*) + 9) // 10] AS threshold_c
    FROM temperature_days
    GROUP BY station_id
),
hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS run
    FROM temperature_days JOIN thresholds USING (station_id)
    WHERE highest > threshold_c
)
SELECT
    station_id,
    min(day) AS start_day,
    max(day) AS end_day,
    count(*) AS days,
    threshold_c,
    max(highest) AS peak_c
FROM hot
GROUP BY station_id, threshold_c, run
HAVING count(*) >= 3
