-- Rounded means are computed exactly: inputs in millionths, then rounded half away from zero.
SELECT vulnerability_tier, num_countries,
       sign(s_cfr) * ((2 * abs(s_cfr) + 100 * n) // (200 * n)) / 10000.0 AS avg_cfr_pct,
       min_cfr_pct, max_cfr_pct,
       sign(s_vax) * ((2 * abs(s_vax) + 100000 * n) // (200000 * n)) / 10.0 AS avg_vaccination_pct,
       sign(s_gdp) * ((2 * abs(s_gdp) + 1000000 * n) // (2000000 * n)) / 1.0 AS avg_gdp_per_capita,
       sign(s_age) * ((2 * abs(s_age) + 100000 * n) // (200000 * n)) / 10.0 AS avg_median_age,
       sign(s_score) * ((2 * abs(s_score) + 100000 * n) // (200000 * n)) / 10.0 AS avg_vulnerability_score,
       min_vulnerability_score, max_vulnerability_score
FROM (
    SELECT
        v.vulnerability_tier,
        count(*) AS num_countries,
        count(*) AS n,
        sum(CAST(round(d.case_fatality_rate_pct * 1000000) AS HUGEINT)) AS s_cfr,
        min(d.case_fatality_rate_pct) AS min_cfr_pct,
        max(d.case_fatality_rate_pct) AS max_cfr_pct,
        sum(CAST(round(coalesce(d.peak_vaccinated_pct, 0) * 1000000) AS HUGEINT)) AS s_vax,
        sum(CAST(round(d.gdp_per_capita * 1000000) AS HUGEINT)) AS s_gdp,
        sum(CAST(round(d.median_age * 1000000) AS HUGEINT)) AS s_age,
        sum(CAST(round(v.vulnerability_score * 1000000) AS HUGEINT)) AS s_score,
        min(v.vulnerability_score) AS min_vulnerability_score,
        max(v.vulnerability_score) AS max_vulnerability_score
    FROM dim d JOIN vulnerability v USING (country_name)
    WHERE d.continent IS NOT NULL AND d.case_fatality_rate_pct IS NOT NULL
    GROUP BY v.vulnerability_tier
)
ORDER BY s_score / n DESC
