SELECT * FROM response ORDER BY days_first_to_peak, country_name
