WITH compared AS (
    SELECT
        formatted_date,
        o.scope IS NULL AS added,
        concat_ws(
            ',',
            if(o.precip_type IS DISTINCT FROM n.precip_type, 'precip_type', NULL),
            CASE WHEN (o.temperature_c IS NULL) <> (n.temperature_c IS NULL)
                OR abs(o.temperature_c - n.temperature_c) > 1e-6
                THEN 'temperature_c' END,
            CASE WHEN (o.apparent_temperature_c IS NULL) <> (n.apparent_temperature_c IS NULL)
                OR abs(o.apparent_temperature_c - n.apparent_temperature_c) > 1e-6
                THEN 'apparent_temperature_c' END,
            CASE WHEN (o.humidity IS NULL) <> (n.humidity IS NULL)
                OR abs(o.humidity - n.humidity) > 1e-6
                THEN 'humidity' END,
            CASE WHEN (o.wind_speed_kmh IS NULL) <> (n.wind_speed_kmh IS NULL)
                OR abs(o.wind_speed_kmh - n.wind_speed_kmh) > 1e-6
                THEN 'wind_speed_kmh' END,
            CASE WHEN (o.visibility_km IS NULL) <> (n.visibility_km IS NULL)
                OR abs(o.visibility_km - n.visibility_km) > 1e-6
                THEN 'visibility_km' END,
            CASE WHEN (o.pressure_millibars IS NULL) <> (n.pressure_millibars IS NULL)
                OR abs(o.pressure_millibars - n.pressure_millibars) > 1e-6
                THEN 'pressure_millibars' END,
            if(o.wind_strength IS DISTINCT FROM n.wind_strength, 'wind_strength', NULL),
            CASE WHEN (o.avg_temperature_c IS NULL) <> (n.avg_temperature_c IS NULL)
                OR abs(o.avg_temperature_c - n.avg_temperature_c) > 1e-6
                THEN 'avg_temperature_c' END,
            CASE WHEN (o.avg_humidity IS NULL) <> (n.avg_humidity IS NULL)
                OR abs(o.avg_humidity - n.avg_humidity) > 1e-6
                THEN 'avg_humidity' END,
            CASE WHEN (o.avg_wind_speed_kmh IS NULL) <> (n.avg_wind_speed_kmh IS NULL)
                OR abs(o.avg_wind_speed_kmh - n.avg_wind_speed_kmh) > 1e-6
                THEN 'avg_wind_speed_kmh' END
        ) AS differing,
        o.avg_temperature_c AS old_avg_temperature_c,
        n.avg_temperature_c AS new_avg_temperature_c
    FROM (FROM daily_rows WHERE scope = 'all') AS n
    LEFT JOIN (FROM daily_rows WHERE scope = 'early') AS o USING (formatted_date)
),
arrivals AS (
    SELECT instant::DATE AS day, count(*) AS n
    FROM parsed_readings
    WHERE received_at >= '2024-01-01'
    GROUP BY ALL
)
SELECT
    formatted_date,
    if(added, 'added', 'changed') AS change_kind,
    if(added, NULL, differing) AS changed_columns,
    coalesce(n, 0) AS new_rows,
    old_avg_temperature_c,
    new_avg_temperature_c
FROM compared LEFT JOIN arrivals ON day = formatted_date
WHERE added OR differing <> ''
