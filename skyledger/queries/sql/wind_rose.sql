WITH classed AS (
    SELECT
        station_id,
        CASE WHEN NOT isnan(wind_bearing_deg) AND wind_bearing_deg BETWEEN 0 AND 360
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
                1 + (floor(wind_bearing_deg / 22.5)::INT + 1) // 2
            ]
            ELSE 'unknown'
        END AS sector,
        (SELECT arg_min(label, up_to) FROM wind_classes WHERE wind_speed_kmh <= up_to)
            AS wind_strength
    FROM current_readings
    WHERE wind_speed_kmh >= 0
)
SELECT *, readings / sum(readings) OVER (PARTITION BY station_id) AS share
FROM (SELECT *, count(*) AS readings FROM classed GROUP BY ALL)
