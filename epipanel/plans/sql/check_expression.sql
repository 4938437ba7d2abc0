SELECT 'new_cases >= 0' AS expression, country_name, report_date, new_cases, new_deaths FROM stg WHERE new_cases < 0
UNION ALL
SELECT 'new_deaths >= 0' AS expression, country_name, report_date, new_cases, new_deaths FROM stg WHERE new_deaths < 0
