SELECT * FROM unfilled_days
