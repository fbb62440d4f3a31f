SELECT
    'precip_type' AS column_name,
    (SELECT precip_type FROM fill_values WHERE scope = 'all') AS mode_value
