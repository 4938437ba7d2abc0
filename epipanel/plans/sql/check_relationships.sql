SELECT 'country_daily_fact' AS model, md5(country_name) AS country_sk, count(*) AS n
FROM enriched WHERE md5(country_name) NOT IN (SELECT country_sk FROM dim) GROUP BY 2
UNION ALL
SELECT 'vaccination_impact', country_sk, count(*) FROM impact WHERE country_sk NOT IN (SELECT country_sk FROM dim) GROUP BY 2
UNION ALL
SELECT 'wave_peaks', md5(country_name), count(*) FROM peaks WHERE md5(country_name) NOT IN (SELECT country_sk FROM dim) GROUP BY 2
