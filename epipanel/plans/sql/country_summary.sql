SELECT * FROM country_summary
