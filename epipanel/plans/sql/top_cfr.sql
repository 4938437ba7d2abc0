SELECT location, peak_total_cases, peak_total_deaths, case_fatality_rate_pct
FROM country_summary WHERE peak_total_cases > 100000
ORDER BY case_fatality_rate_pct DESC NULLS FIRST, location LIMIT 10
