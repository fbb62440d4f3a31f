SELECT
    own.station_id,
    own.day,
    own.mean AS avg_temperature_c,
    avg(other.mean) FILTER (own.day - other.day < 7) AS mean_7d,
    count(*) FILTER (own.day - other.day < 7) AS days_7d,
    avg(other.mean) AS mean_30d,
    count(*) AS days_30d
FROM temperature_days AS own
JOIN temperature_days AS other
    ON other.station_id = own.station_id AND other.day BETWEEN own.day - 29 AND own.day
GROUP BY own.station_id, own.day, own.mean
