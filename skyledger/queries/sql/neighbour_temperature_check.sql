SELECT
    own.station_id,
    own.instant,
    own.temperature_c,
    count(*) AS neighbours,
    median(other.temperature_c) AS neighbour_median_c
FROM temperature_readings AS own
JOIN station_distances AS d ON d.station_id = own.station_id
JOIN temperature_readings AS other ON other.station_id = d.other_id AND other.instant = own.instant
WHERE d.km <= 50 AND d.other_id <> d.station_id
GROUP BY ALL
HAVING neighbours >= 2 AND abs(own.temperature_c - neighbour_median_c) > 5
