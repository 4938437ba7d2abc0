-- The revised delivery replaces the first only if it breaks no load rule.
SELECT * FROM state_rows
WHERE (SELECT count(*) FROM revised_rows WHERE state IS NULL OR date IS NULL OR length(state) > 5) > 0
UNION ALL
SELECT * FROM revised_rows
WHERE (SELECT count(*) FROM revised_rows WHERE state IS NULL OR date IS NULL OR length(state) > 5) = 0
