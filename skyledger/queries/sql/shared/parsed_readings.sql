-- Every row with its instant, and with null for whatever is missing.
SELECT * REPLACE (
    if(precip_type IN (FROM missing_tokens), NULL, precip_type) AS precip_type,
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(apparent_temperature_c), NULL, apparent_temperature_c) AS apparent_temperature_c,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed_kmh), NULL, wind_speed_kmh) AS wind_speed_kmh,
    if(isnan(visibility_km), NULL, visibility_km) AS visibility_km,
    if(isnan(pressure_millibars), NULL, pressure_millibars) AS pressure_millibars
)
FROM weather_readings LEFT JOIN written_times USING (formatted_date)
