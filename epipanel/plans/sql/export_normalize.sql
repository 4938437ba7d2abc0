SELECT location, continent, CAST(population AS DOUBLE) AS population, gdp_per_capita, median_age,
       CAST(peak_total_cases AS DOUBLE) AS peak_total_cases, CAST(peak_total_deaths AS DOUBLE) AS peak_total_deaths,
       case_fatality_rate_pct, max_vaccination_pct, CAST(days_with_data AS DOUBLE) AS days_with_data,
       strftime(first_reported_date, '%Y-%m-%d') AS first_reported_date,
       strftime(last_reported_date, '%Y-%m-%d') AS last_reported_date
FROM country_summary
