SELECT state, date AS date_raw,
       CASE WHEN date BETWEEN 0 AND 99999999
            THEN CAST(TRY_STRPTIME(lpad(CAST(date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS report_date
FROM state_feed_revised
