-- Row count of each mart the build publishes.
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM range(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS row_count
UNION ALL SELECT 'dim_country', (SELECT count(*) FROM dim)
UNION ALL SELECT 'fct_country_daily', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'fct_map_spread', (SELECT count(*) FROM stg)
UNION ALL SELECT 'fct_wave_peaks', (SELECT count(*) FROM peaks)
UNION ALL SELECT 'fct_continent_summary', (SELECT count(DISTINCT continent) FROM dim)
UNION ALL SELECT 'fct_gdp_outcomes', (SELECT count(DISTINCT income_bucket) FROM dim)
UNION ALL SELECT 'fct_us_state_severity', (SELECT count(*) FROM severity)
UNION ALL SELECT 'fct_us_regional_summary', (SELECT count(DISTINCT coalesce(r.region, 'Other Territories')) FROM severity s LEFT JOIN regions r USING (state_code))
UNION ALL SELECT 'fct_wave_response_speed', (SELECT count(*) FROM response)
UNION ALL SELECT 'fct_early_warning_signals', (SELECT count(*) FROM warning)
UNION ALL SELECT 'fct_vaccination_impact', (SELECT count(*) FROM impact)
UNION ALL SELECT 'fct_country_vulnerability_index', (SELECT count(*) FROM vulnerability)
UNION ALL SELECT 'fct_pandemic_scorecard', (SELECT count(*) FROM dim WHERE continent IS NOT NULL)
UNION ALL SELECT 'fct_vulnerability_validation', (SELECT count(DISTINCT v.vulnerability_tier) FROM dim d JOIN vulnerability v USING (country_name) WHERE d.continent IS NOT NULL AND d.case_fatality_rate_pct IS NOT NULL)
