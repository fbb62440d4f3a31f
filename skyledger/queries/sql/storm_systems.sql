WITH RECURSIVE gusts AS (
    SELECT obs_id, station_id, instant, wind_speed_kmh
    FROM current_readings
    WHERE wind_speed_kmh > 61.6
),
links AS (
    SELECT a.obs_id, b.obs_id AS linked_id
    FROM gusts AS a
    JOIN station_distances AS d ON d.station_id = a.station_id AND d.km <= 50
    JOIN gusts AS b
        ON b.station_id = d.other_id
        AND b.instant BETWEEN a.instant - INTERVAL 3 HOUR AND a.instant + INTERVAL 3 HOUR
),
reachable AS (
    SELECT obs_id AS origin, obs_id FROM links GROUP BY obs_id HAVING obs_id = min(linked_id)
    UNION
    SELECT origin, linked_id FROM reachable JOIN links USING (obs_id)
),
storms AS (
    SELECT
        storm_id,
        min(instant) AS storm_start,
        max(instant) AS storm_end,
        count(*) AS readings,
        count(DISTINCT station_id) AS stations,
        max(wind_speed_kmh) AS peak_wind_kmh,
        first(station_id ORDER BY wind_speed_kmh DESC, station_id) AS peak_station_id
    FROM gusts JOIN (SELECT obs_id, min(origin) AS storm_id FROM reachable GROUP BY ALL) USING (obs_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (peak_station_id),
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE peak_wind_kmh <= up_to) AS peak_strength,
    peak_station_id
FROM storms
