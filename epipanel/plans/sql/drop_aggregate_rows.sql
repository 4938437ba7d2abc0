SELECT * FROM epi_daily WHERE continent IS NOT NULL
