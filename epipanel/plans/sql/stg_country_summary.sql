SELECT location AS country_name, continent, population, gdp_per_capita, median_age, peak_total_cases,
       peak_total_deaths, case_fatality_rate_pct, max_vaccination_pct, days_with_data,
       first_reported_date, last_reported_date
FROM country_summary
