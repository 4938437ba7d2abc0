SELECT location, peak_total_deaths, case_fatality_rate_pct
FROM country_summary ORDER BY peak_total_deaths DESC NULLS LAST, location LIMIT 5
