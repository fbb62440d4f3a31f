SELECT * REPLACE (
    if(temperature_c BETWEEN -80 AND 80, temperature_c, NULL) AS temperature_c,
    if(humidity BETWEEN 0 AND 1, humidity, NULL) AS humidity,
    if(wind_speed_kmh >= 0, wind_speed_kmh, NULL) AS wind_speed_kmh,
    if(pressure_millibars > 0, pressure_millibars, NULL) AS pressure_millibars
)
FROM current_readings
