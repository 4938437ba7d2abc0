SELECT income_bucket, num_countries, total_population, avg_gdp_per_capita, total_cases, total_deaths,
       CASE WHEN total_cases > 0 AND total_deaths IS NOT NULL
            THEN sign(total_deaths) * CAST((2 * abs(CAST(total_deaths AS HUGEINT)) * 1000000 + total_cases) // (2 * CAST(total_cases AS HUGEINT)) AS DOUBLE) / 10000.0
       END AS income_bucket_cfr_pct,
       avg_peak_vaccinated_pct
FROM (
    SELECT income_bucket, count(*) AS num_countries, sum(population) AS total_population,
           avg(gdp_per_capita) AS avg_gdp_per_capita,
           sum(peak_total_cases) AS total_cases, sum(peak_total_deaths) AS total_deaths,
           avg(peak_vaccinated_pct) AS avg_peak_vaccinated_pct
    FROM dim GROUP BY income_bucket
)
ORDER BY avg_gdp_per_capita DESC NULLS LAST, income_bucket
