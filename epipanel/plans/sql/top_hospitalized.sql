SELECT state, max(hospitalized_currently) AS peak_hospitalised
FROM state_rows GROUP BY state
ORDER BY peak_hospitalised DESC NULLS FIRST, state LIMIT 10
