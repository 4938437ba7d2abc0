SELECT * FROM warning ORDER BY growth_multiplier_14d DESC, country_name
