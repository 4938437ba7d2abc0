SELECT continent, num_countries, total_population, total_cases, total_deaths,
       CASE WHEN total_cases > 0 AND total_deaths IS NOT NULL
            THEN sign(total_deaths) * CAST((2 * abs(CAST(total_deaths AS HUGEINT)) * 1000000 + total_cases) // (2 * CAST(total_cases AS HUGEINT)) AS DOUBLE) / 10000.0
       END AS continent_cfr_pct,
       avg_peak_vaccinated_pct, avg_gdp_per_capita
FROM (
    SELECT continent, count(*) AS num_countries, sum(population) AS total_population,
           sum(peak_total_cases) AS total_cases, sum(peak_total_deaths) AS total_deaths,
           avg(peak_vaccinated_pct) AS avg_peak_vaccinated_pct, avg(gdp_per_capita) AS avg_gdp_per_capita
    FROM dim WHERE continent IS NOT NULL GROUP BY continent
)
ORDER BY continent_cfr_pct DESC NULLS LAST, continent
