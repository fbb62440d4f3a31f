SELECT year, month, mode_precip_type FROM unfilled_months
