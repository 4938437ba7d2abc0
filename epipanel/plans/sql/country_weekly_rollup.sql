SELECT country_name, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(DISTINCT report_date) AS reported_days
FROM stg
GROUP BY ALL
