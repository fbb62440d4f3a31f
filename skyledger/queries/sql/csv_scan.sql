WITH typed AS (
    SELECT
        *,
        if(field IN (FROM missing_tokens), NULL, field) AS text,
        if(regexp_full_match(field, '[+-]?\d+'), try_cast(field AS BIGINT), NULL) AS whole,
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(field AS DOUBLE)
        END AS number
    FROM csv_cells
    WHERE line_no IS NOT NULL
)
SELECT
    delivery_id,
    max(whole) FILTER (header = 'obs_id') AS obs_id,
    max(whole) FILTER (header = 'station_id') AS station_id,
    max(text) FILTER (header = 'Formatted Date') AS formatted_date,
    max(text) FILTER (header = 'Precip Type') AS precip_type,
    max(number) FILTER (header = 'Temperature (C)') AS temperature_c,
    max(number) FILTER (header = 'Apparent Temperature (C)') AS apparent_temperature_c,
    max(number) FILTER (header = 'Humidity') AS humidity,
    max(number) FILTER (header = 'Wind Speed (km/h)') AS wind_speed_kmh,
    max(number) FILTER (header = 'Visibility (km)') AS visibility_km,
    max(number) FILTER (header = 'Pressure (millibars)') AS pressure_millibars,
    max(number) FILTER (header = 'wind_bearing_deg') AS wind_bearing_deg,
    max(text) FILTER (header = 'remarks') AS remarks
FROM typed
GROUP BY delivery_id, line_no
