SELECT 'stg_country_daily' AS model, 'continent' AS column_name, continent AS value, count(*) AS n
FROM stg WHERE continent NOT IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
GROUP BY continent
UNION ALL
SELECT 'dim_country', 'income_bucket', income_bucket, count(*)
FROM dim WHERE income_bucket NOT IN ('Unknown', 'Low income', 'Lower-middle', 'Upper-middle', 'High income')
GROUP BY income_bucket
UNION ALL
SELECT 'vulnerability_index', 'vulnerability_tier', vulnerability_tier, count(*)
FROM vulnerability WHERE vulnerability_tier NOT IN ('Low', 'Medium', 'High', 'Critical')
GROUP BY vulnerability_tier
UNION ALL
SELECT 'early_warning_signals', 'initial_spread_tier', initial_spread_tier, count(*)
FROM warning WHERE initial_spread_tier NOT IN ('Explosive (≥10x in 14 days)', 'Rapid (5-10x in 14 days)',
                                               'Moderate (2-5x in 14 days)', 'Slow (< 2x in 14 days)')
GROUP BY initial_spread_tier
