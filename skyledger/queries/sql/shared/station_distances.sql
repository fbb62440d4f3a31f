WITH located AS (
    FROM weather_stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT
    a.station_id,
    b.station_id AS other_id,
    2 * 6371 * asin(sqrt(least(
        1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS km
FROM located AS a, located AS b
