, stored AS (
    SELECT 'global_epidemiology' AS table_name, location AS entity, date, total_cases AS cases, total_deaths AS deaths FROM country_rows
    UNION ALL
    SELECT 'us_state_tracking', state, date, positive, death FROM state_rows
),
entities AS (
    SELECT table_name, entity FROM stored GROUP BY table_name, entity
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, entity) = 1
),
dates AS (
    SELECT table_name, date FROM stored GROUP BY table_name, date
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, date) = 1
)
SELECT table_name, 'entity' AS lookup, entity, date, cases, deaths FROM stored JOIN entities USING (table_name, entity)
UNION ALL
SELECT table_name, 'date', entity, date, cases, deaths FROM stored JOIN dates USING (table_name, date)
UNION ALL
SELECT table_name, 'both', entity, date, cases, deaths
FROM stored JOIN entities USING (table_name, entity) JOIN dates USING (table_name, date)
