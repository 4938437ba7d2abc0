SELECT s.*, coalesce(new_rows, 0) AS new_rows
FROM ({pandemic_scorecard}) s
LEFT JOIN (
    SELECT location AS country_name, count(*) AS new_rows FROM country_rows
    WHERE date > (SELECT max(date) FROM country_rows WHERE date <= DATE '2025-12-31')
    GROUP BY location
) USING (country_name)
