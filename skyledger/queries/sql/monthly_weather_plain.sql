SELECT
    year,
    month,
    avg_temperature_c AS temperature_c,
    avg_apparent_temperature_c AS apparent_temperature_c,
    avg_humidity AS humidity,
    avg_visibility_km AS visibility_km,
    avg_pressure_millibars AS pressure_millibars,
    mode_precip_type
FROM monthly_rows
WHERE scope = 'all'
