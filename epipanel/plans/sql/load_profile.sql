SELECT 'global_epidemiology' AS table_name, count(*) AS n_rows, 14 AS n_cols,
       count(DISTINCT location) AS n_entities, min(date) AS min_date, max(date) AS max_date
FROM country_rows
UNION ALL
SELECT 'us_state_tracking', count(*), 11, count(DISTINCT state), min(date), max(date) FROM state_rows
