, factors AS (
    UNPIVOT (SELECT country_name, gdp_per_capita, median_age, peak_vaccinated_pct FROM dim)
    ON gdp_per_capita, median_age, peak_vaccinated_pct INTO NAME factor VALUE x
),
outcomes AS (
    UNPIVOT (SELECT country_name, case_fatality_rate_pct, peak_total_deaths * 1e6 / nullif(population, 0) AS deaths_per_million FROM dim)
    ON case_fatality_rate_pct, deaths_per_million INTO NAME outcome VALUE y
),
ranked AS (
    SELECT factor, outcome, x, y,
           rank() OVER (PARTITION BY factor, outcome ORDER BY x) + (count(*) OVER (PARTITION BY factor, outcome, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY factor, outcome ORDER BY y) + (count(*) OVER (PARTITION BY factor, outcome, y) - 1) / 2.0 AS ry
    FROM factors JOIN outcomes USING (country_name)
)
SELECT factor, outcome, count(*) AS n_countries, corr(x, y) AS pearson, corr(rx, ry) AS spearman
FROM ranked
GROUP BY ALL
