, reports AS (
    SELECT stg.country_name, dim.continent, income_bucket, year(report_date) AS year, quarter(report_date) AS quarter, new_cases, new_deaths
    FROM stg JOIN dim USING (country_name)
),
subtotals AS (
    SELECT continent, income_bucket, year, quarter, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, list(DISTINCT country_name) AS countries
    FROM reports
    GROUP BY GROUPING SETS (
        (continent, income_bucket, year, quarter), (continent, income_bucket, year), (continent, income_bucket),
        (continent, year, quarter), (continent, year), (continent),
        (income_bucket, year, quarter), (income_bucket, year), (income_bucket), (year, quarter), (year), ()
    )
)
SELECT * EXCLUDE (countries), len(countries) AS n_countries,
       (SELECT sum(population) FROM dim WHERE list_contains(countries, country_name)) AS population
FROM subtotals
