SELECT * EXCLUDE (scope, owner, year, readings)
    REPLACE (format('{:04d}-{:02d}', year, month) AS month)
FROM monthly_rows
WHERE scope = 'all'
