SELECT location, date, count(*) AS n
FROM country_rows WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY location, date HAVING count(*) > 1
