SELECT unnest([
    'temperature_c', 'apparent_temperature_c', 'humidity',
    'wind_speed_kmh', 'visibility_km', 'pressure_millibars'
]) AS measure
