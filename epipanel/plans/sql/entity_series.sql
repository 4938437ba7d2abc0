SELECT date, new_cases_per_million, new_deaths_per_million
FROM country_rows
WHERE location = (SELECT location FROM country_rows GROUP BY location ORDER BY count(*) DESC, location LIMIT 1)
  AND date >= DATE '2021-01-01'
ORDER BY date
