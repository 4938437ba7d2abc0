SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE new_cases IS NULL) AS null_new_cases,
       count(*) FILTER (WHERE new_deaths IS NULL) AS null_new_deaths,
       count(*) FILTER (WHERE location IS NULL) AS null_location,
       count(*) FILTER (WHERE date IS NULL) AS null_date
FROM country_rows
