SELECT md5(country_name) AS country_sk, country_name, continent, report_date, year_month, new_cases, new_deaths,
       new_cases_7d_avg, new_deaths_7d_avg, total_cases, total_deaths, running_cfr_pct, total_vaccinations, vaccinated_pct
FROM enriched
