, placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY state_code ORDER BY report_date, cumulative_positive_tests, currently_hospitalized NULLS FIRST,
            cumulative_hospitalized NULLS FIRST, currently_in_icu NULLS FIRST, currently_on_ventilator NULLS FIRST,
            cumulative_deaths, cumulative_total_tests NULLS FIRST, positive_test_rate NULLS FIRST
    ) AS place
    FROM stg_state
),
deltas AS (
    SELECT *,
           cumulative_positive_tests - lag(cumulative_positive_tests) OVER w AS new_positive_tests,
           cumulative_deaths - lag(cumulative_deaths) OVER w AS new_deaths
    FROM placed
    WINDOW w AS (PARTITION BY state_code ORDER BY place)
)
SELECT state_code, report_date, strftime(report_date, '%Y-%m') AS year_month,
       cumulative_positive_tests, cumulative_deaths, cumulative_hospitalized, currently_hospitalized,
       currently_in_icu, currently_on_ventilator, cumulative_total_tests, positive_test_rate, new_positive_tests, new_deaths,
       avg(new_positive_tests) OVER w AS new_positive_tests_7d_avg, avg(new_deaths) OVER w AS new_deaths_7d_avg
FROM deltas
WINDOW w AS (PARTITION BY state_code ORDER BY place ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
