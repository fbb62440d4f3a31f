WITH pressures AS (
    FROM current_readings WHERE pressure_millibars > 0
)
SELECT
    own.station_id,
    own.instant,
    own.pressure_millibars,
    max(base.instant) AS base_instant,
    own.pressure_millibars - arg_max(base.pressure_millibars, base.instant) AS change_millibars
FROM pressures AS own
LEFT JOIN pressures AS base
    ON base.station_id = own.station_id
    AND base.instant BETWEEN own.instant - INTERVAL 4 HOUR AND own.instant - INTERVAL 3 HOUR
GROUP BY own.station_id, own.instant, own.pressure_millibars
