WITH gaps AS (
    SELECT station_id, instant
    FROM valid_readings
    WHERE temperature_c IS NULL AND station_id IN (SELECT station_id FROM station_distances)
),
nearest AS (
    SELECT gaps.*, d.other_id AS donor_station_id, d.km AS distance_km, donor.temperature_c
    FROM gaps
    JOIN station_distances AS d ON d.station_id = gaps.station_id AND d.km <= 50
    JOIN temperature_readings AS donor
        ON donor.station_id = d.other_id AND donor.instant = gaps.instant
    QUALIFY row_number() OVER (
        PARTITION BY gaps.station_id, gaps.instant ORDER BY d.km, d.other_id
    ) = 1
)
SELECT * FROM gaps LEFT JOIN nearest USING (station_id, instant)
