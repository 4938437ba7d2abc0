SELECT location AS country, date_text AS date,
       CASE WHEN new_cases < 0 THEN 0 ELSE new_cases END AS new_cases,
       CASE WHEN new_deaths < 0 THEN 0 ELSE new_deaths END AS new_deaths
FROM feed_parsed
