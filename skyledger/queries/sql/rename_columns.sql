SELECT
    delivery_id,
    max(field) FILTER (header = 'Formatted Date') AS formatted_date,
    max(field) FILTER (header = 'Precip Type') AS precip_type,
    max(field) FILTER (header = 'Temperature (C)') AS temperature_c,
    max(field) FILTER (header = 'Apparent Temperature (C)') AS apparent_temperature_c,
    max(field) FILTER (header = 'Humidity') AS humidity,
    max(field) FILTER (header = 'Wind Speed (km/h)') AS wind_speed_kmh,
    max(field) FILTER (header = 'Visibility (km)') AS visibility_km,
    max(field) FILTER (header = 'Pressure (millibars)') AS pressure_millibars
FROM csv_cells
WHERE line_no IS NOT NULL
GROUP BY delivery_id, line_no
