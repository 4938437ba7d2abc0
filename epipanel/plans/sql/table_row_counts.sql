SELECT 'global_epidemiology' AS table_name, (SELECT count(*) FROM country_rows) AS row_count
UNION ALL SELECT 'us_state_tracking', (SELECT count(*) FROM state_rows)
UNION ALL SELECT 'country_summary', (SELECT count(*) FROM country_summary)
