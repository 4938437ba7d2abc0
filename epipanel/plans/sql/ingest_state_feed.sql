SELECT * FROM state_rows
