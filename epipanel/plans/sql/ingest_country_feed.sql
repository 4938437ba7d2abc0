SELECT * FROM country_rows
