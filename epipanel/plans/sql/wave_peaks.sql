SELECT md5(country_name) AS country_sk, country_name, continent, peak_date, peak_year_month,
       sign(peak_avg) * floor(abs(peak_avg) * 100 + 0.5) / 100 + 0.0 AS peak_new_cases_7d_avg
FROM peaks
