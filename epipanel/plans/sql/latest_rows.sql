SELECT location, date, new_cases, new_deaths, people_vaccinated_per_hundred
FROM country_rows
WHERE location = (SELECT location FROM country_rows GROUP BY location ORDER BY count(*) DESC, location LIMIT 1)
ORDER BY date DESC
LIMIT 10
