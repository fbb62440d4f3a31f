WITH distances AS (
    SELECT
        station_id,
        grid_row::INTEGER AS grid_row,
        grid_column::INTEGER AS grid_column,
        2 * 6371 * asin(sqrt(least(
            1,
            pow(sin(radians(-89.875 + 0.25 * grid_row - latitude) / 2), 2)
                + cos(radians(latitude)) * cos(radians(-89.875 + 0.25 * grid_row))
                * pow(sin(radians(-179.875 + 0.25 * grid_column - longitude) / 2), 2)
        ))) AS km
    FROM weather_stations, range(720) AS northwards(grid_row), range(1440) AS eastwards(grid_column)
    WHERE latitude BETWEEN -90 AND 90
        AND longitude BETWEEN -180 AND 180
        AND abs(-89.875 + 0.25 * grid_row - latitude) < 0.5
)
SELECT
    day,
    grid_row,
    grid_column,
    count(*) AS stations,
    min(km) AS nearest_km,
    sum(mean / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature_c
FROM temperature_days JOIN distances USING (station_id)
WHERE km <= 50
GROUP BY ALL
