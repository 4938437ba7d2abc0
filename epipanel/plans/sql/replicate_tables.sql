SELECT 'global_epidemiology' AS table_name, (SELECT count(*) FROM country_rows) AS n_rows, 14 AS n_cols
UNION ALL SELECT 'us_state_tracking', (SELECT count(*) FROM state_rows), 11
UNION ALL SELECT 'country_summary', (SELECT count(*) FROM country_summary), 12
