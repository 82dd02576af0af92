SELECT * FROM historical_persons ORDER BY ALL NULLS FIRST LIMIT 1000
