SELECT
    gap.station_id,
    gap.instant,
    arg_max(donor.precip_type, donor.instant) AS precip_type,
    max(donor.instant) AS donor_instant
FROM (FROM current_readings WHERE precip_type IS NULL) AS gap
LEFT JOIN (FROM current_readings WHERE precip_type IS NOT NULL) AS donor
    ON donor.station_id = gap.station_id
    AND donor.instant BETWEEN gap.instant - INTERVAL 6 HOUR AND gap.instant
GROUP BY ALL
