WITH deciding AS (
    FROM usable_revisions
    QUALIFY row_number() OVER (
        PARTITION BY station_id, instant ORDER BY issued_at DESC, revision_id DESC
    ) = 1
)
SELECT
    station_id,
    instant,
    obs_id,
    revision_id,
    if(revision_id IS NULL, r.precip_type, d.precip_type) AS precip_type,
    if(revision_id IS NULL, r.temperature_c, d.temperature_c) AS temperature_c,
    if(revision_id IS NULL, r.apparent_temperature_c, d.apparent_temperature_c)
        AS apparent_temperature_c,
    if(revision_id IS NULL, r.humidity, d.humidity) AS humidity,
    if(revision_id IS NULL, r.wind_speed_kmh, d.wind_speed_kmh) AS wind_speed_kmh,
    if(revision_id IS NULL, r.visibility_km, d.visibility_km) AS visibility_km,
    if(revision_id IS NULL, r.pressure_millibars, d.pressure_millibars) AS pressure_millibars
FROM current_readings AS r FULL JOIN deciding AS d USING (station_id, instant)
WHERE change_kind IS DISTINCT FROM 'withdraw'
