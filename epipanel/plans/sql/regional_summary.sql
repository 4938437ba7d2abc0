-- Rounded means are computed exactly in whole units, rounded half away from zero.
SELECT region, num_states, total_peak_hospitalized, total_peak_icu, total_peak_ventilator, total_deaths,
       total_positive_cases,
       sign(r) * ((2 * abs(r) + 100000000 * nr) // (200000000 * nr)) / 10000.0 AS avg_peak_positive_rate,
       sign(h) * ((2 * abs(h) + nh) // (2 * nh)) / 1.0 AS avg_peak_hospitalized_per_state,
       sign(i) * ((2 * abs(i) + ni) // (2 * ni)) / 1.0 AS avg_peak_icu_per_state
FROM (
    SELECT coalesce(l.region, 'Other Territories') AS region,
           count(*) AS num_states,
           sum(s.peak_currently_hospitalized) AS total_peak_hospitalized,
           sum(s.peak_currently_in_icu) AS total_peak_icu,
           sum(s.peak_currently_on_ventilator) AS total_peak_ventilator,
           sum(s.peak_cumulative_deaths) AS total_deaths,
           sum(s.peak_cumulative_positive) AS total_positive_cases,
           sum(CAST(round(s.peak_positive_test_rate * 1000000000000) AS HUGEINT)) AS r,
           count(s.peak_positive_test_rate) AS nr,
           sum(CAST(s.peak_currently_hospitalized AS HUGEINT)) AS h,
           count(s.peak_currently_hospitalized) AS nh,
           sum(CAST(s.peak_currently_in_icu AS HUGEINT)) AS i,
           count(s.peak_currently_in_icu) AS ni
    FROM severity s
    LEFT JOIN regions l USING (state_code)
    GROUP BY 1
)
ORDER BY total_peak_hospitalized DESC NULLS LAST, region
