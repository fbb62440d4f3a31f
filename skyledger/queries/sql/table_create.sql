SELECT row_number() OVER (ORDER BY formatted_date) AS id, * EXCLUDE (scope, owner)
FROM daily_rows
WHERE scope = 'all'
