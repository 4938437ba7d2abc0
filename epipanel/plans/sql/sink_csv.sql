-- An empty text reads back from CSV as NULL.
SELECT nullif(location, '') AS location, nullif(continent, '') AS continent, date, new_cases, new_deaths,
       total_cases, total_deaths, new_cases_per_million, new_deaths_per_million, total_vaccinations,
       people_vaccinated_per_hundred, population, gdp_per_capita, median_age
FROM country_rows
