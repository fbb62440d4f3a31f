SELECT
    *,
    sum(heating_degree_days) OVER (PARTITION BY station_id, year ORDER BY month)
        AS heating_year_to_date
FROM (
    SELECT
        station_id,
        year(day)::INT AS year,
        month(day)::INT AS month,
        count(*) AS days,
        sum(greatest(0, 18 - (lowest + highest) / 2)) AS heating_degree_days,
        sum(greatest(0, (lowest + highest) / 2 - 18)) AS cooling_degree_days,
        count(*) FILTER (lowest < 0) AS frost_days
    FROM temperature_days
    GROUP BY ALL
)
