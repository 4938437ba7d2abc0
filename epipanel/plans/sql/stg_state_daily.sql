SELECT * FROM stg_state
