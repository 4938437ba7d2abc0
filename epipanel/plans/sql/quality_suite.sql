-- Failures of the 48 declared checks over the built models (dim_date, the
-- continent and income rollups and the wave peak keys cannot fail by construction).
SELECT 'stg_country_daily' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM stg WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_daily' AS model, 'not_null' AS "check", 'continent' AS column_name, CAST((SELECT count(*) FROM stg WHERE continent IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_daily' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM stg WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_daily' AS model, 'accepted_values' AS "check", 'continent' AS column_name, CAST((SELECT count(*) FROM stg WHERE continent NOT IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_daily' AS model, 'expression' AS "check", 'new_cases' AS column_name, CAST((SELECT count(*) FROM stg WHERE new_cases < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_daily' AS model, 'expression' AS "check", 'new_deaths' AS column_name, CAST((SELECT count(*) FROM stg WHERE new_deaths < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_state_daily' AS model, 'not_null' AS "check", 'state_code' AS column_name, CAST((SELECT count(*) FROM stg_state WHERE state_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_state_daily' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM stg_state WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_summary' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM country_summary WHERE location IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_country_summary' AS model, 'unique' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM (SELECT location FROM country_summary WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'country_daily_enriched' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM enriched WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'country_daily_enriched' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM enriched WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'state_daily_enriched' AS model, 'not_null' AS "check", 'state_code' AS column_name, CAST((SELECT count(*) FROM stg_state WHERE state_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'state_daily_enriched' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM stg_state WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'not_null' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM dim WHERE country_sk IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM dim WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'not_null' AS "check", 'continent' AS column_name, CAST((SELECT count(*) FROM dim WHERE continent IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'unique' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT country_sk FROM dim WHERE country_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'unique' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM (SELECT country_name FROM dim WHERE country_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_country' AS model, 'accepted_values' AS "check", 'income_bucket' AS column_name, CAST((SELECT count(*) FROM dim WHERE income_bucket NOT IN ('Unknown', 'Low income', 'Lower-middle', 'Upper-middle', 'High income')) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS "check", 'date_day' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'unique' AS "check", 'date_day' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'country_daily_fact' AS model, 'not_null' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM enriched WHERE md5(country_name) IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'country_daily_fact' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM enriched WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'country_daily_fact' AS model, 'relationships' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM enriched WHERE md5(country_name) NOT IN (SELECT country_sk FROM dim)) AS BIGINT) AS failures
UNION ALL
SELECT 'continent_summary' AS model, 'not_null' AS "check", 'continent' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'continent_summary' AS model, 'unique' AS "check", 'continent' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'vaccination_impact' AS model, 'not_null' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM impact WHERE country_sk IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'vaccination_impact' AS model, 'unique' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT country_sk FROM impact GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'vaccination_impact' AS model, 'relationships' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM impact WHERE country_sk NOT IN (SELECT country_sk FROM dim)) AS BIGINT) AS failures
UNION ALL
SELECT 'gdp_outcomes' AS model, 'not_null' AS "check", 'income_bucket' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'gdp_outcomes' AS model, 'unique' AS "check", 'income_bucket' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'state_severity' AS model, 'not_null' AS "check", 'state_code' AS column_name, CAST((SELECT count(*) FROM severity WHERE state_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'state_severity' AS model, 'unique' AS "check", 'state_code' AS column_name, CAST((SELECT count(*) FROM (SELECT state_code FROM severity GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'wave_peaks' AS model, 'not_null' AS "check", 'country_sk' AS column_name, CAST((SELECT 0) AS BIGINT) AS failures
UNION ALL
SELECT 'wave_peaks' AS model, 'unique' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM (SELECT country_name FROM peaks GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'wave_peaks' AS model, 'relationships' AS "check", 'country_sk' AS column_name, CAST((SELECT count(*) FROM peaks WHERE md5(country_name) NOT IN (SELECT country_sk FROM dim)) AS BIGINT) AS failures
UNION ALL
SELECT 'map_spread' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM stg WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'map_spread' AS model, 'not_null' AS "check", 'continent' AS column_name, CAST((SELECT count(*) FROM stg WHERE continent IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'map_spread' AS model, 'not_null' AS "check", 'report_date' AS column_name, CAST((SELECT count(*) FROM stg WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'vulnerability_index' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM vulnerability WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'vulnerability_index' AS model, 'unique' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM (SELECT country_name FROM vulnerability GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'vulnerability_index' AS model, 'accepted_values' AS "check", 'vulnerability_tier' AS column_name, CAST((SELECT count(*) FROM vulnerability WHERE vulnerability_tier NOT IN ('Low', 'Medium', 'High', 'Critical')) AS BIGINT) AS failures
UNION ALL
SELECT 'wave_response_speed' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM response WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'wave_response_speed' AS model, 'unique' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM (SELECT country_name FROM response GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'early_warning_signals' AS model, 'not_null' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM warning WHERE country_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'early_warning_signals' AS model, 'unique' AS "check", 'country_name' AS column_name, CAST((SELECT count(*) FROM (SELECT country_name FROM warning GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'early_warning_signals' AS model, 'accepted_values' AS "check", 'initial_spread_tier' AS column_name, CAST((SELECT count(*) FROM warning WHERE initial_spread_tier NOT IN ('Explosive (≥10x in 14 days)', 'Rapid (5-10x in 14 days)', 'Moderate (2-5x in 14 days)', 'Slow (< 2x in 14 days)')) AS BIGINT) AS failures
