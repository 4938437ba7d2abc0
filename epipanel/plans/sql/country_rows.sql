-- Typed country rows as the load stores them: aggregates dropped, text parsed,
-- negative daily counts raised to 0. Number text is trimmed and must be a plain
-- decimal number (optional sign, fraction, exponent); a long needs a whole value.
feed_text AS (
    SELECT
        country AS location,
        continent,
        date AS date_text,
        trim(new_cases, ' ' || chr(9) || chr(10) || chr(13)) AS t_new_cases,
        trim(new_deaths, ' ' || chr(9) || chr(10) || chr(13)) AS t_new_deaths,
        trim(total_cases, ' ' || chr(9) || chr(10) || chr(13)) AS t_total_cases,
        trim(total_deaths, ' ' || chr(9) || chr(10) || chr(13)) AS t_total_deaths,
        trim(new_cases_per_million, ' ' || chr(9) || chr(10) || chr(13)) AS t_new_cases_per_million,
        trim(new_deaths_per_million, ' ' || chr(9) || chr(10) || chr(13)) AS t_new_deaths_per_million,
        trim(total_vaccinations, ' ' || chr(9) || chr(10) || chr(13)) AS t_total_vaccinations,
        trim(people_vaccinated_per_hundred, ' ' || chr(9) || chr(10) || chr(13)) AS t_people_vaccinated_per_hundred,
        trim(population, ' ' || chr(9) || chr(10) || chr(13)) AS t_population,
        trim(gdp_per_capita, ' ' || chr(9) || chr(10) || chr(13)) AS t_gdp_per_capita,
        trim(median_age, ' ' || chr(9) || chr(10) || chr(13)) AS t_median_age
    FROM epi_daily
),
feed_numbers AS (
    SELECT
        location, continent, date_text,
        CASE WHEN regexp_full_match(t_new_cases, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_new_cases AS DOUBLE) END AS d_new_cases,
        CASE WHEN regexp_full_match(t_new_deaths, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_new_deaths AS DOUBLE) END AS d_new_deaths,
        CASE WHEN regexp_full_match(t_total_cases, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_total_cases AS DOUBLE) END AS d_total_cases,
        CASE WHEN regexp_full_match(t_total_deaths, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_total_deaths AS DOUBLE) END AS d_total_deaths,
        CASE WHEN regexp_full_match(t_new_cases_per_million, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_new_cases_per_million AS DOUBLE) END AS new_cases_per_million,
        CASE WHEN regexp_full_match(t_new_deaths_per_million, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_new_deaths_per_million AS DOUBLE) END AS new_deaths_per_million,
        CASE WHEN regexp_full_match(t_total_vaccinations, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_total_vaccinations AS DOUBLE) END AS d_total_vaccinations,
        CASE WHEN regexp_full_match(t_people_vaccinated_per_hundred, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_people_vaccinated_per_hundred AS DOUBLE) END AS people_vaccinated_per_hundred,
        CASE WHEN regexp_full_match(t_population, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_population AS DOUBLE) END AS d_population,
        CASE WHEN regexp_full_match(t_gdp_per_capita, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_gdp_per_capita AS DOUBLE) END AS gdp_per_capita,
        CASE WHEN regexp_full_match(t_median_age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_median_age AS DOUBLE) END AS median_age
    FROM feed_text
),
feed_parsed AS (
    SELECT
        location, continent, date_text,
        CASE WHEN d_new_cases = floor(d_new_cases) THEN CAST(d_new_cases AS BIGINT) END AS new_cases,
        CASE WHEN d_new_deaths = floor(d_new_deaths) THEN CAST(d_new_deaths AS BIGINT) END AS new_deaths,
        CASE WHEN d_total_cases = floor(d_total_cases) THEN CAST(d_total_cases AS BIGINT) END AS total_cases,
        CASE WHEN d_total_deaths = floor(d_total_deaths) THEN CAST(d_total_deaths AS BIGINT) END AS total_deaths,
        new_cases_per_million, new_deaths_per_million,
        CASE WHEN d_total_vaccinations = floor(d_total_vaccinations) THEN CAST(d_total_vaccinations AS BIGINT) END AS total_vaccinations,
        people_vaccinated_per_hundred,
        CASE WHEN d_population = floor(d_population) THEN CAST(d_population AS BIGINT) END AS population,
        gdp_per_capita, median_age
    FROM feed_numbers
),
country_rows AS (
    SELECT
        location, continent,
        CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) AS date,
        CASE WHEN new_cases < 0 THEN 0 ELSE new_cases END AS new_cases,
        CASE WHEN new_deaths < 0 THEN 0 ELSE new_deaths END AS new_deaths,
        total_cases, total_deaths, new_cases_per_million, new_deaths_per_million,
        total_vaccinations, people_vaccinated_per_hundred, population, gdp_per_capita, median_age
    FROM feed_parsed
    WHERE continent IS NOT NULL
),
country_summary AS (
    SELECT
        location, continent,
        max(population) AS population,
        max(gdp_per_capita) AS gdp_per_capita,
        max(median_age) AS median_age,
        max(total_cases) AS peak_total_cases,
        max(total_deaths) AS peak_total_deaths,
        CASE WHEN max(total_cases) > 0 AND max(total_deaths) IS NOT NULL
             THEN sign(max(total_deaths)) * CAST((2 * abs(CAST(max(total_deaths) AS HUGEINT)) * 1000000 + max(total_cases)) // (2 * CAST(max(total_cases) AS HUGEINT)) AS DOUBLE) / 10000.0
        END AS case_fatality_rate_pct,
        max(people_vaccinated_per_hundred) AS max_vaccination_pct,
        count(DISTINCT date) AS days_with_data,
        min(date) AS first_reported_date,
        max(date) AS last_reported_date
    FROM country_rows
    GROUP BY location, continent
),
stg AS (
    SELECT
        location AS country_name, continent, date AS report_date,
        greatest(coalesce(new_cases, 0), 0) AS new_cases,
        greatest(coalesce(new_deaths, 0), 0) AS new_deaths,
        total_cases, total_deaths, new_cases_per_million, new_deaths_per_million, total_vaccinations,
        people_vaccinated_per_hundred AS vaccinated_pct, population, gdp_per_capita, median_age
    FROM country_rows
    WHERE continent IS NOT NULL AND date >= DATE '2020-01-01'
),
enriched AS (
    SELECT
        country_name, continent, report_date, strftime(report_date, '%Y-%m') AS year_month,
        new_cases, new_deaths, total_cases, total_deaths,
        avg(new_cases) OVER w7 AS new_cases_7d_avg,
        avg(new_deaths) OVER w7 AS new_deaths_7d_avg,
        CASE WHEN total_cases > 0 AND total_deaths IS NOT NULL
             THEN sign(total_deaths) * CAST((2 * abs(CAST(total_deaths AS HUGEINT)) * 1000000 + total_cases) // (2 * CAST(total_cases AS HUGEINT)) AS DOUBLE) / 10000.0
        END AS running_cfr_pct,
        vaccinated_pct, total_vaccinations, population, gdp_per_capita, median_age
    FROM stg
    WINDOW w7 AS (PARTITION BY country_name ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
dim AS (
    SELECT
        md5(country_name) AS country_sk,
        country_name, continent,
        CASE WHEN gdp_per_capita IS NULL THEN 'Unknown'
             WHEN gdp_per_capita < 4000 THEN 'Low income'
             WHEN gdp_per_capita < 13000 THEN 'Lower-middle'
             WHEN gdp_per_capita < 40000 THEN 'Upper-middle'
             ELSE 'High income' END AS income_bucket,
        population, gdp_per_capita, median_age, first_reported_date, last_reported_date, days_with_data,
        peak_total_cases, peak_total_deaths, peak_vaccinated_pct,
        CASE WHEN peak_total_cases > 0 AND peak_total_deaths IS NOT NULL
             THEN sign(peak_total_deaths) * CAST((2 * abs(CAST(peak_total_deaths AS HUGEINT)) * 1000000 + peak_total_cases) // (2 * CAST(peak_total_cases AS HUGEINT)) AS DOUBLE) / 10000.0
        END AS case_fatality_rate_pct
    FROM (
        SELECT
            country_name,
            max(continent) AS continent,
            max(population) AS population,
            max(gdp_per_capita) AS gdp_per_capita,
            max(median_age) AS median_age,
            min(report_date) AS first_reported_date,
            max(report_date) AS last_reported_date,
            count(DISTINCT report_date) AS days_with_data,
            max(total_cases) AS peak_total_cases,
            max(total_deaths) AS peak_total_deaths,
            max(vaccinated_pct) AS peak_vaccinated_pct
        FROM enriched
        GROUP BY country_name
    )
),
onsets AS (
    SELECT country_name, min(report_date) AS onset_date
    FROM enriched WHERE new_cases_7d_avg > 5
    GROUP BY country_name
),
peaks AS (
    SELECT country_name, continent, report_date AS peak_date, year_month AS peak_year_month, new_cases_7d_avg AS peak_avg
    FROM (
        SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY new_cases_7d_avg DESC, report_date ASC) AS rn
        FROM enriched
    )
    WHERE rn = 1
),
response AS (
    SELECT
        p.country_name, d.continent, d.income_bucket, d.population,
        o.onset_date AS first_spread_date, p.peak_date,
        CAST(p.peak_date - o.onset_date AS INTEGER) AS days_first_to_peak,
        sign(p.peak_avg / nullif(CAST(d.population AS DOUBLE), 0) * 1000000) * floor(abs(p.peak_avg / nullif(CAST(d.population AS DOUBLE), 0) * 1000000) * 100 + 0.5) / 100 + 0.0 AS peak_cases_per_million,
        d.case_fatality_rate_pct,
        CASE WHEN p.peak_date - o.onset_date < 60 THEN 'Fast (< 2 months)'
             WHEN p.peak_date - o.onset_date < 120 THEN 'Moderate (2-4 months)'
             WHEN p.peak_date - o.onset_date < 180 THEN 'Slow (4-6 months)'
             ELSE 'Very slow (> 6 months)' END AS response_speed_bucket
    FROM peaks p
    JOIN onsets o USING (country_name)
    JOIN dim d USING (country_name)
    WHERE p.peak_date > o.onset_date
),
growth AS (
    SELECT
        o.country_name,
        max(CASE WHEN e.report_date = o.onset_date THEN e.new_cases_7d_avg END) AS d1,
        max(CASE WHEN e.report_date = o.onset_date + 13 THEN e.new_cases_7d_avg END) AS d14,
        max(e.new_cases_7d_avg) AS max_avg
    FROM onsets o JOIN enriched e USING (country_name)
    GROUP BY o.country_name
),
warning AS (
    SELECT
        g.country_name, d.continent, d.income_bucket,
        sign(g.d1) * floor(abs(g.d1) * 10 + 0.5) / 10 + 0.0 AS cases_day_1,
        sign(g.d14) * floor(abs(g.d14) * 10 + 0.5) / 10 + 0.0 AS cases_day_14,
        sign(g.d14 / g.d1) * floor(abs(g.d14 / g.d1) * 10 + 0.5) / 10 + 0.0 AS growth_multiplier_14d,
        sign((pow(g.d14 / g.d1, 1.0 / 13) - 1) * 100) * floor(abs((pow(g.d14 / g.d1, 1.0 / 13) - 1) * 100) * 100 + 0.5) / 100 + 0.0 AS daily_growth_rate_pct,
        sign(g.max_avg / nullif(CAST(d.population AS DOUBLE), 0) * 1000000) * floor(abs(g.max_avg / nullif(CAST(d.population AS DOUBLE), 0) * 1000000) * 100 + 0.5) / 100 + 0.0 AS peak_cases_per_million,
        d.case_fatality_rate_pct,
        CASE WHEN g.d14 / g.d1 >= 10 THEN 'Explosive (≥10x in 14 days)'
             WHEN g.d14 / g.d1 >= 5 THEN 'Rapid (5-10x in 14 days)'
             WHEN g.d14 / g.d1 >= 2 THEN 'Moderate (2-5x in 14 days)'
             ELSE 'Slow (< 2x in 14 days)' END AS initial_spread_tier
    FROM growth g JOIN dim d USING (country_name)
    WHERE g.d14 IS NOT NULL
),
crossings AS (
    SELECT country_name, min(report_date) AS crossing_date
    FROM enriched WHERE vaccinated_pct >= 50
    GROUP BY country_name
),
phases AS (
    SELECT
        e.country_name,
        max(e.continent) AS continent,
        max(e.population) AS population,
        sum(CASE WHEN c.crossing_date IS NULL OR e.report_date < c.crossing_date THEN e.new_deaths END) AS pre_deaths,
        count(DISTINCT CASE WHEN c.crossing_date IS NULL OR e.report_date < c.crossing_date THEN e.report_date END) AS pre_days,
        sum(CASE WHEN e.report_date >= c.crossing_date THEN e.new_deaths END) AS post_deaths,
        count(DISTINCT CASE WHEN e.report_date >= c.crossing_date THEN e.report_date END) AS post_days
    FROM enriched e LEFT JOIN crossings c USING (country_name)
    GROUP BY e.country_name
),
impact AS (
    SELECT
        md5(country_name) AS country_sk, country_name, continent, population,
        CAST(pre_deaths AS BIGINT) AS pre_deaths, CAST(pre_days AS BIGINT) AS pre_days,
        CAST(post_deaths AS BIGINT) AS post_deaths, CAST(post_days AS BIGINT) AS post_days,
        CASE WHEN population > 0
             THEN sign(pre_deaths) * CAST((2 * abs(CAST(pre_deaths AS HUGEINT)) * 10000000000 + CAST(pre_days AS HUGEINT) * population) // (2 * CAST(pre_days AS HUGEINT) * population) AS DOUBLE) / 10000.0
        END AS pre_daily_deaths_per_million,
        CASE WHEN population > 0
             THEN sign(post_deaths) * CAST((2 * abs(CAST(post_deaths AS HUGEINT)) * 10000000000 + CAST(post_days AS HUGEINT) * population) // (2 * CAST(post_days AS HUGEINT) * population) AS DOUBLE) / 10000.0
        END AS post_daily_deaths_per_million
    FROM phases
    WHERE pre_days > 0 AND post_days > 0
),
vulnerability AS (
    SELECT
        country_sk, country_name, continent, income_bucket, population, gdp_per_capita, median_age,
        peak_vaccinated_pct, case_fatality_rate_pct,
        sign(age_risk * 100) * floor(abs(age_risk * 100) * 10 + 0.5) / 10 + 0.0 AS age_risk_score,
        sign(income_risk * 100) * floor(abs(income_risk * 100) * 10 + 0.5) / 10 + 0.0 AS income_risk_score,
        sign(vax_risk * 100) * floor(abs(vax_risk * 100) * 10 + 0.5) / 10 + 0.0 AS vax_risk_score,
        sign((0.35::DOUBLE * age_risk + 0.35::DOUBLE * income_risk + 0.30::DOUBLE * vax_risk) * 100)
            * floor(abs((0.35::DOUBLE * age_risk + 0.35::DOUBLE * income_risk + 0.30::DOUBLE * vax_risk) * 100) * 10 + 0.5) / 10 + 0.0 AS vulnerability_score,
        CASE WHEN 0.35::DOUBLE * age_risk + 0.35::DOUBLE * income_risk + 0.30::DOUBLE * vax_risk >= 0.75 THEN 'Critical'
             WHEN 0.35::DOUBLE * age_risk + 0.35::DOUBLE * income_risk + 0.30::DOUBLE * vax_risk >= 0.50 THEN 'High'
             WHEN 0.35::DOUBLE * age_risk + 0.35::DOUBLE * income_risk + 0.30::DOUBLE * vax_risk >= 0.25 THEN 'Medium'
             ELSE 'Low' END AS vulnerability_tier
    FROM (
        SELECT *,
            percent_rank() OVER (ORDER BY median_age ASC) AS age_risk,
            percent_rank() OVER (ORDER BY gdp_per_capita DESC) AS income_risk,
            percent_rank() OVER (ORDER BY coalesce(peak_vaccinated_pct, 0) DESC) AS vax_risk
        FROM dim
        WHERE continent IS NOT NULL AND median_age IS NOT NULL AND gdp_per_capita IS NOT NULL
    )
)
