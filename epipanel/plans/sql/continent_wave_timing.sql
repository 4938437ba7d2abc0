, continent_weeks AS (
    SELECT dim.continent, CAST(date_trunc('week', report_date) AS DATE) AS week_start, sum(new_cases) AS cases
    FROM stg JOIN dim USING (country_name) WHERE dim.population <> 0
    GROUP BY ALL
),
continent_people AS (SELECT continent, sum(population) AS people FROM dim WHERE population <> 0 GROUP BY continent),
wave_tops AS (
    SELECT continent, week_start, cases FROM continent_weeks w
    WHERE cases > 0
      AND NOT EXISTS (FROM continent_weeks o WHERE o.continent = w.continent AND o.cases >= w.cases
                      AND o.week_start BETWEEN w.week_start - 56 AND w.week_start - 7)
      AND NOT EXISTS (FROM continent_weeks o WHERE o.continent = w.continent AND o.cases > w.cases
                      AND o.week_start BETWEEN w.week_start + 7 AND w.week_start + 56)
)
SELECT continent, week_start AS peak_week,
       CAST((2 * CAST(cases AS HUGEINT) * 100000000 + people) // (2 * CAST(people AS HUGEINT)) AS DOUBLE) / 100.0 AS peak_cases_per_million,
       (SELECT min(w.week_start - o.week_start) // 7 FROM wave_tops o
        WHERE o.continent <> w.continent AND o.week_start <= w.week_start) AS weeks_after_other
FROM wave_tops w JOIN continent_people USING (continent)
