WITH months AS (
    SELECT
        station_id, year(instant)::INT AS year, month(instant)::INT AS month,
        avg(temperature_c) AS mean
    FROM temperature_readings
    GROUP BY ALL
)
SELECT
    station_id,
    own.year,
    month,
    own.mean AS avg_temperature_c,
    avg(other.mean) AS normal_c,
    count(*) AS years,
    own.mean - avg(other.mean) AS anomaly_c,
    own.mean - max(other.mean) FILTER (other.year = own.year - 1) AS year_change_c
FROM months AS own JOIN months AS other USING (station_id, month)
GROUP BY station_id, own.year, month, own.mean
