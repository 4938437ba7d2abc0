-- Per-million rates are stored to 3 places, so the 7-row mean is computed
-- exactly on thousandths and rounded half away from zero to 2 places.
SELECT country_name, continent, report_date,
       coalesce(new_cases_per_million, 0) AS new_cases_per_million,
       coalesce(new_deaths_per_million, 0) AS new_deaths_per_million,
       sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) / 100.0 AS new_cases_7d_avg_per_million,
       total_cases, total_deaths, population
FROM (
    SELECT *,
        sum(CAST(round(coalesce(new_cases_per_million, 0) * 1000) AS BIGINT)) OVER w AS s,
        count(*) OVER w AS n
    FROM stg
    WINDOW w AS (PARTITION BY country_name ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
ORDER BY report_date, country_name
