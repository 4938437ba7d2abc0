SELECT 'global_epidemiology' AS table_name, rule, violations FROM (
    SELECT
        count(*) FILTER (WHERE location IS NULL) AS location_not_null,
        count(*) FILTER (WHERE date IS NULL) AS date_not_null,
        count(*) FILTER (WHERE length(location) > 100) AS location_max_100,
        count(*) FILTER (WHERE length(continent) > 50) AS continent_max_50,
        count(*) FILTER (WHERE new_cases < 0) AS new_cases_non_negative,
        count(*) FILTER (WHERE new_deaths < 0) AS new_deaths_non_negative
    FROM country_rows
) UNPIVOT (violations FOR rule IN (location_not_null, date_not_null, location_max_100, continent_max_50,
                                   new_cases_non_negative, new_deaths_non_negative))
UNION ALL
SELECT 'us_state_tracking', rule, violations FROM (
    SELECT
        count(*) FILTER (WHERE state IS NULL) AS state_not_null,
        count(*) FILTER (WHERE date IS NULL) AS date_not_null,
        count(*) FILTER (WHERE length(state) > 5) AS state_max_5
    FROM revised_rows
) UNPIVOT (violations FOR rule IN (state_not_null, date_not_null, state_max_5))
