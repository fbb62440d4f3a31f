SELECT
    *,
    (SELECT arg_min(label, up_to) FROM wind_classes WHERE wind_speed_kmh <= up_to) AS wind_strength
FROM (
    SELECT r.* REPLACE (
        coalesce(r.precip_type, f.precip_type) AS precip_type,
        coalesce(r.temperature_c, f.temperature_c) AS temperature_c,
        coalesce(r.apparent_temperature_c, f.apparent_temperature_c) AS apparent_temperature_c,
        coalesce(r.humidity, f.humidity) AS humidity,
        coalesce(r.wind_speed_kmh, f.wind_speed_kmh) AS wind_speed_kmh,
        coalesce(r.visibility_km, f.visibility_km) AS visibility_km,
        coalesce(r.pressure_millibars, f.pressure_millibars) AS pressure_millibars
    )
    FROM cleaning_inputs AS r JOIN fill_values AS f USING (scope, owner)
)
