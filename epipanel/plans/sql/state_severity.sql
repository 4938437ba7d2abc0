SELECT * FROM severity ORDER BY peak_currently_hospitalized DESC NULLS LAST, state_code
