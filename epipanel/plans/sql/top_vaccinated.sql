SELECT location, max_vaccination_pct, case_fatality_rate_pct
FROM country_summary WHERE max_vaccination_pct IS NOT NULL
ORDER BY max_vaccination_pct DESC, location LIMIT 10
