SELECT * FROM revised_rows WHERE state IS NULL OR date IS NULL
