WITH medians AS (
    SELECT
        scope,
        owner,
        median(temperature_c) AS temperature_c,
        median(apparent_temperature_c) AS apparent_temperature_c,
        median(humidity) AS humidity,
        median(wind_speed_kmh) AS wind_speed_kmh,
        median(visibility_km) AS visibility_km,
        median(pressure_millibars) AS pressure_millibars
    FROM cleaning_inputs
    GROUP BY ALL
),
modes AS (
    SELECT scope, owner, first(precip_type ORDER BY n DESC, precip_type) AS precip_type
    FROM (SELECT scope, owner, precip_type, count(*) AS n FROM cleaning_inputs GROUP BY ALL)
    WHERE precip_type IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM medians LEFT JOIN modes USING (scope, owner)
