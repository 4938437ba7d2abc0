-- Means and sums in exact whole units: rates in thousandths, rounded means in hundredths.
SELECT country_name, continent, month,
       sign(sum(h)) * ((2 * abs(sum(h)) + 10 * count(*)) // (20 * count(*))) / 10.0 AS avg_cases_per_million,
       sum(k) / 1000.0 AS total_cases_per_million
FROM (
    SELECT *, strftime(report_date, '%Y-%m') AS month,
           sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS h,
           CAST(round(coalesce(new_cases_per_million, 0) * 1000) AS BIGINT) AS k
    FROM (
        SELECT *,
            sum(CAST(round(coalesce(new_cases_per_million, 0) * 1000) AS BIGINT)) OVER w AS s,
            count(*) OVER w AS n
        FROM stg
        WINDOW w AS (PARTITION BY country_name ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    )
)
WHERE report_date >= DATE '2020-03-01'
GROUP BY country_name, continent, month
ORDER BY month, country_name
