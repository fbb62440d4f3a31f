WITH RECURSIVE reachable AS (
    SELECT station_id, station_id AS reached FROM weather_stations
    UNION
    SELECT reachable.station_id, d.other_id
    FROM reachable JOIN station_distances AS d ON d.station_id = reachable.reached AND d.km <= 20
)
SELECT station_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
