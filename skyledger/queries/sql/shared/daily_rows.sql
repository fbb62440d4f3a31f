SELECT
    scope,
    owner,
    instant::DATE AS formatted_date,
    precip_type,
    temperature_c,
    apparent_temperature_c,
    humidity,
    wind_speed_kmh,
    visibility_km,
    pressure_millibars,
    wind_strength,
    avg(temperature_c) OVER same_day AS avg_temperature_c,
    avg(humidity) OVER same_day AS avg_humidity,
    avg(wind_speed_kmh) OVER same_day AS avg_wind_speed_kmh
FROM cleaned_readings
WHERE instant IS NOT NULL
WINDOW same_day AS (PARTITION BY scope, owner, instant::DATE)
QUALIFY row_number() OVER (
    same_day ORDER BY instant, obs_id NULLS LAST, precip_type, temperature_c,
        apparent_temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars
) = 1
