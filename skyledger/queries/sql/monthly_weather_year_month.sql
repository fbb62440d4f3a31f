SELECT * EXCLUDE (scope, owner, readings) FROM monthly_rows WHERE scope = 'distinct'
