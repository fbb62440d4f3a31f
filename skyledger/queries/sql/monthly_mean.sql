SELECT * EXCLUDE (mode_precip_type, readings) FROM unfilled_months
