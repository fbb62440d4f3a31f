WITH judged AS (
    SELECT
        obs_id,
        r.station_id,
        formatted_date,
        concat_ws(
            ',',
            if(s.station_id IS NULL, 'unknown_station', NULL),
            if(instant IS NULL, 'bad_time', NULL),
            CASE WHEN precip_type IS NULL
                OR temperature_c IS NULL
                OR apparent_temperature_c IS NULL
                OR humidity IS NULL
                OR wind_speed_kmh IS NULL
                OR visibility_km IS NULL
                OR pressure_millibars IS NULL
                THEN 'missing_value'
            END,
            if(temperature_c < -80 OR temperature_c > 80, 'temperature_range', NULL),
            if(humidity < 0 OR humidity > 1, 'humidity_range', NULL)
        ) AS reasons
    FROM parsed_readings AS r LEFT JOIN weather_stations AS s ON r.station_id = s.station_id
)
SELECT *, count(*) AS copies FROM judged WHERE reasons <> '' GROUP BY ALL
