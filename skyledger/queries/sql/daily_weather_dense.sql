SELECT *
FROM (SELECT day AS formatted_date FROM calendar_days)
LEFT JOIN (SELECT * EXCLUDE (scope, owner) FROM daily_rows WHERE scope = 'all')
    USING (formatted_date)
