SELECT * EXCLUDE (scope, owner) FROM daily_rows WHERE scope = 'all'
