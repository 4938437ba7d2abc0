-- Every field where the load-time summary and the country dimension disagree, as text.
SELECT s.location AS country_name, 'continent' AS field, CAST(s.continent AS VARCHAR) AS summary_value, CAST(d.continent AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.continent IS DISTINCT FROM d.continent
UNION ALL
SELECT s.location AS country_name, 'population' AS field, CAST(s.population AS VARCHAR) AS summary_value, CAST(d.population AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.population IS DISTINCT FROM d.population
UNION ALL
SELECT s.location AS country_name, 'gdp_per_capita' AS field, CAST(s.gdp_per_capita AS VARCHAR) AS summary_value, CAST(d.gdp_per_capita AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.gdp_per_capita IS DISTINCT FROM d.gdp_per_capita
UNION ALL
SELECT s.location AS country_name, 'median_age' AS field, CAST(s.median_age AS VARCHAR) AS summary_value, CAST(d.median_age AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.median_age IS DISTINCT FROM d.median_age
UNION ALL
SELECT s.location AS country_name, 'peak_total_cases' AS field, CAST(s.peak_total_cases AS VARCHAR) AS summary_value, CAST(d.peak_total_cases AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.peak_total_cases IS DISTINCT FROM d.peak_total_cases
UNION ALL
SELECT s.location AS country_name, 'peak_total_deaths' AS field, CAST(s.peak_total_deaths AS VARCHAR) AS summary_value, CAST(d.peak_total_deaths AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.peak_total_deaths IS DISTINCT FROM d.peak_total_deaths
UNION ALL
SELECT s.location AS country_name, 'case_fatality_rate_pct' AS field, CAST(s.case_fatality_rate_pct AS VARCHAR) AS summary_value, CAST(d.case_fatality_rate_pct AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.case_fatality_rate_pct IS DISTINCT FROM d.case_fatality_rate_pct
UNION ALL
SELECT s.location AS country_name, 'max_vaccination_pct' AS field, CAST(s.max_vaccination_pct AS VARCHAR) AS summary_value, CAST(d.peak_vaccinated_pct AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.max_vaccination_pct IS DISTINCT FROM d.peak_vaccinated_pct
UNION ALL
SELECT s.location AS country_name, 'days_with_data' AS field, CAST(s.days_with_data AS VARCHAR) AS summary_value, CAST(d.days_with_data AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.days_with_data IS DISTINCT FROM d.days_with_data
UNION ALL
SELECT s.location AS country_name, 'first_reported_date' AS field, CAST(s.first_reported_date AS VARCHAR) AS summary_value, CAST(d.first_reported_date AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.first_reported_date IS DISTINCT FROM d.first_reported_date
UNION ALL
SELECT s.location AS country_name, 'last_reported_date' AS field, CAST(s.last_reported_date AS VARCHAR) AS summary_value, CAST(d.last_reported_date AS VARCHAR) AS dim_value
FROM country_summary s JOIN dim d ON s.location = d.country_name
WHERE s.last_reported_date IS DISTINCT FROM d.last_reported_date
UNION ALL
SELECT location, 'missing_in_dim', NULL, NULL FROM country_summary WHERE location NOT IN (SELECT country_name FROM dim)
UNION ALL
SELECT country_name, 'missing_in_summary', NULL, NULL FROM dim WHERE country_name NOT IN (SELECT location FROM country_summary)
