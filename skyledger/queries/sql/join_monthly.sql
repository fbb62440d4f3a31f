SELECT * EXCLUDE (readings) FROM unfilled_months
