SELECT country, date,
       CASE WHEN n_new_cases = floor(n_new_cases) THEN CAST(n_new_cases AS BIGINT) END AS new_cases,
       CASE WHEN n_new_deaths = floor(n_new_deaths) THEN CAST(n_new_deaths AS BIGINT) END AS new_deaths,
       CASE WHEN n_total_cases = floor(n_total_cases) THEN CAST(n_total_cases AS BIGINT) END AS total_cases,
       CASE WHEN n_total_deaths = floor(n_total_deaths) THEN CAST(n_total_deaths AS BIGINT) END AS total_deaths,
       CASE WHEN n_total_vaccinations = floor(n_total_vaccinations) THEN CAST(n_total_vaccinations AS BIGINT) END AS total_vaccinations,
       CASE WHEN n_population = floor(n_population) THEN CAST(n_population AS BIGINT) END AS population,
       n_new_cases_per_million AS new_cases_per_million,
       n_new_deaths_per_million AS new_deaths_per_million,
       n_people_vaccinated_per_hundred AS people_vaccinated_per_hundred,
       n_gdp_per_capita AS gdp_per_capita,
       n_median_age AS median_age
FROM (
    SELECT country, date,
        CASE WHEN regexp_full_match(trim(new_cases, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(new_cases, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_new_cases,
        CASE WHEN regexp_full_match(trim(new_deaths, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(new_deaths, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_new_deaths,
        CASE WHEN regexp_full_match(trim(total_cases, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_cases, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_total_cases,
        CASE WHEN regexp_full_match(trim(total_deaths, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_deaths, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_total_deaths,
        CASE WHEN regexp_full_match(trim(total_vaccinations, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(total_vaccinations, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_total_vaccinations,
        CASE WHEN regexp_full_match(trim(population, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(population, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_population,
        CASE WHEN regexp_full_match(trim(new_cases_per_million, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(new_cases_per_million, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_new_cases_per_million,
        CASE WHEN regexp_full_match(trim(new_deaths_per_million, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(new_deaths_per_million, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_new_deaths_per_million,
        CASE WHEN regexp_full_match(trim(people_vaccinated_per_hundred, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(people_vaccinated_per_hundred, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_people_vaccinated_per_hundred,
        CASE WHEN regexp_full_match(trim(gdp_per_capita, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(gdp_per_capita, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_gdp_per_capita,
        CASE WHEN regexp_full_match(trim(median_age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(median_age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS n_median_age
    FROM epi_daily
)
