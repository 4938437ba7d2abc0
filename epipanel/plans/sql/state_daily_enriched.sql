SELECT state_code, report_date, strftime(report_date, '%Y-%m') AS year_month,
       cumulative_positive_tests, cumulative_deaths, cumulative_hospitalized, currently_hospitalized,
       currently_in_icu, currently_on_ventilator, cumulative_total_tests, positive_test_rate,
       cumulative_positive_tests - lag(cumulative_positive_tests) OVER w AS new_positive_tests,
       cumulative_deaths - lag(cumulative_deaths) OVER w AS new_deaths
FROM stg_state
WINDOW w AS (PARTITION BY state_code ORDER BY report_date)
