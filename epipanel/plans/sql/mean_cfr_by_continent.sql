-- Rates are stored to 4 places: the mean is taken exactly in ten-thousandths.
SELECT continent,
       sign(sum(k)) * ((2 * abs(sum(k)) + count(*)) // (2 * count(*))) / 10000.0 AS avg_cfr,
       count(*) AS countries
FROM (
    SELECT continent, CAST(round(case_fatality_rate_pct * 10000) AS BIGINT) AS k
    FROM country_summary WHERE case_fatality_rate_pct IS NOT NULL
)
GROUP BY continent ORDER BY avg_cfr DESC
