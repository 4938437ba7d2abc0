-- Every day between a country's first and last report, with the latest known cumulative figures.
, reports AS (
    SELECT country_name, report_date, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths,
           max(total_cases) AS total_cases, max(total_deaths) AS total_deaths,
           max(total_vaccinations) AS total_vaccinations, max(vaccinated_pct) AS vaccinated_pct
    FROM stg GROUP BY country_name, report_date
), days AS (
    SELECT country_name, continent, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM (
        SELECT country_name, max(continent) AS continent, min(report_date) AS first_day, max(report_date) AS last_day
        FROM stg GROUP BY country_name
    )
)
SELECT d.country_name, d.continent, d.date_day, strftime(d.date_day, '%Y-%m') AS year_month,
       dayofweek(d.date_day) IN (0, 6) AS is_weekend, r.report_date IS NOT NULL AS is_reported,
       r.new_cases, r.new_deaths,
       last_value(r.total_cases IGNORE NULLS) OVER w AS total_cases,
       last_value(r.total_deaths IGNORE NULLS) OVER w AS total_deaths,
       last_value(r.total_vaccinations IGNORE NULLS) OVER w AS total_vaccinations,
       last_value(r.vaccinated_pct IGNORE NULLS) OVER w AS vaccinated_pct
FROM days d LEFT JOIN reports r ON r.country_name = d.country_name AND r.report_date = d.date_day
WHERE d.date_day < DATE '2026-12-31'
WINDOW w AS (PARTITION BY d.country_name ORDER BY d.date_day)
