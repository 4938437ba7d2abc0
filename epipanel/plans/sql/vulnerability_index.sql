SELECT * FROM vulnerability ORDER BY vulnerability_score DESC, country_name
