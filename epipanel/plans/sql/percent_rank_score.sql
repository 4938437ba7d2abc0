SELECT country_name, gdp_per_capita AS value,
       percent_rank() OVER (ORDER BY gdp_per_capita ASC NULLS LAST) AS score
FROM dim
