-- Typed state rows as the load stores them (dates read leniently), and the staged panel.
state_rows AS (
    SELECT
        state,
        CASE WHEN date BETWEEN 0 AND 99999999
             THEN CAST(TRY_STRPTIME(lpad(CAST(date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS date,
        positive, negative,
        "hospitalizedCurrently" AS hospitalized_currently,
        "hospitalizedCumulative" AS hospitalized_cumulative,
        "inIcuCurrently" AS in_icu_currently,
        "onVentilatorCurrently" AS on_ventilator_currently,
        death,
        "totalTestResults" AS total_test_results,
        "positiveRate" AS positive_rate
    FROM state_feed
),
stg_state AS (
    SELECT
        upper(state) AS state_code,
        date AS report_date,
        coalesce(positive, 0) AS cumulative_positive_tests,
        coalesce(negative, 0) AS cumulative_negative_tests,
        hospitalized_currently AS currently_hospitalized,
        hospitalized_cumulative AS cumulative_hospitalized,
        in_icu_currently AS currently_in_icu,
        on_ventilator_currently AS currently_on_ventilator,
        coalesce(death, 0) AS cumulative_deaths,
        total_test_results AS cumulative_total_tests,
        positive_rate AS positive_test_rate
    FROM state_rows
    WHERE date >= DATE '2020-01-01'
),
severity AS (
    SELECT
        state_code,
        min(report_date) AS first_reported_date,
        max(report_date) AS last_reported_date,
        max(currently_hospitalized) AS peak_currently_hospitalized,
        max(currently_in_icu) AS peak_currently_in_icu,
        max(currently_on_ventilator) AS peak_currently_on_ventilator,
        max(cumulative_deaths) AS peak_cumulative_deaths,
        max(cumulative_positive_tests) AS peak_cumulative_positive,
        max(cumulative_total_tests) AS peak_cumulative_total_tests,
        max(positive_test_rate) AS peak_positive_test_rate
    FROM stg_state
    GROUP BY state_code
),
regions AS (
    SELECT * FROM (VALUES
        ('NY', 'Northeast'), ('NJ', 'Northeast'), ('MA', 'Northeast'), ('CT', 'Northeast'), ('PA', 'Northeast'),
        ('ME', 'Northeast'), ('NH', 'Northeast'), ('VT', 'Northeast'), ('RI', 'Northeast'),
        ('TX', 'South'), ('FL', 'South'), ('GA', 'South'), ('AL', 'South'), ('MS', 'South'), ('LA', 'South'),
        ('TN', 'South'), ('SC', 'South'), ('NC', 'South'), ('VA', 'South'), ('AR', 'South'), ('KY', 'South'),
        ('WV', 'South'), ('DC', 'South'), ('MD', 'South'), ('DE', 'South'), ('OK', 'South'),
        ('IL', 'Midwest'), ('OH', 'Midwest'), ('MI', 'Midwest'), ('IN', 'Midwest'), ('WI', 'Midwest'),
        ('MN', 'Midwest'), ('MO', 'Midwest'), ('IA', 'Midwest'), ('KS', 'Midwest'), ('NE', 'Midwest'),
        ('SD', 'Midwest'), ('ND', 'Midwest'),
        ('CA', 'West'), ('WA', 'West'), ('OR', 'West'), ('AZ', 'West'), ('CO', 'West'), ('NV', 'West'),
        ('UT', 'West'), ('NM', 'West'), ('ID', 'West'), ('MT', 'West'), ('WY', 'West'), ('AK', 'West'), ('HI', 'West')
    ) AS l(state_code, region)
),
revised_rows AS (
    SELECT
        state,
        CASE WHEN date BETWEEN 0 AND 99999999
             THEN CAST(TRY_STRPTIME(lpad(CAST(date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS date,
        positive, negative,
        "hospitalizedCurrently" AS hospitalized_currently,
        "hospitalizedCumulative" AS hospitalized_cumulative,
        "inIcuCurrently" AS in_icu_currently,
        "onVentilatorCurrently" AS on_ventilator_currently,
        death,
        "totalTestResults" AS total_test_results,
        "positiveRate" AS positive_rate
    FROM state_feed_revised
)
