SELECT country_name, 'spread' AS condition, onset_date AS first_date FROM onsets
UNION ALL
SELECT country_name, 'vaccinated_50' AS condition, crossing_date AS first_date FROM crossings
