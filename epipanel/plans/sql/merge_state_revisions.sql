, earlier AS (
    SELECT * REPLACE (upper(state) AS state) FROM state_rows WHERE date IS NOT NULL AND length(state) <= 5
    QUALIFY row_number() OVER (PARTITION BY upper(state), date ORDER BY state) = 1
),
later AS (
    SELECT * REPLACE (upper(state) AS state) FROM revised_rows WHERE date IS NOT NULL AND length(state) <= 5
    QUALIFY row_number() OVER (PARTITION BY upper(state), date ORDER BY state) = 1
)
SELECT state, date, CASE WHEN a.date_found IS NULL THEN 'insert' WHEN b.date_found IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.* EXCLUDE (state, date, date_found)
FROM (SELECT *, date AS date_found FROM earlier) a FULL JOIN (SELECT *, date AS date_found FROM later) b USING (state, date)
WHERE a.date_found IS NULL OR b.date_found IS NULL
   OR (a.positive, a.negative, a.hospitalized_currently, a.hospitalized_cumulative, a.in_icu_currently,
       a.on_ventilator_currently, a.death, a.total_test_results, a.positive_rate) IS DISTINCT FROM
      (b.positive, b.negative, b.hospitalized_currently, b.hospitalized_cumulative, b.in_icu_currently,
       b.on_ventilator_currently, b.death, b.total_test_results, b.positive_rate)
