, loads AS (
    SELECT state_code, report_date,
           avg(patients) OVER (PARTITION BY state_code ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS load
    FROM (SELECT state_code, report_date, max(currently_hospitalized) AS patients
          FROM stg_state WHERE currently_hospitalized IS NOT NULL GROUP BY ALL)
), high AS (
    SELECT * FROM loads l WHERE load > 0 AND 2 * load >= (SELECT max(load) FROM loads m WHERE m.state_code = l.state_code)
), starts AS (
    SELECT state_code, report_date AS surge_start FROM high h WHERE NOT EXISTS (
        SELECT 1 FROM high p WHERE p.state_code = h.state_code AND p.report_date < h.report_date AND h.report_date - p.report_date <= 14)
), surges AS (
    SELECT h.state_code, surge_start, max(h.report_date) AS surge_end,
           min_by(h.report_date, (-load, h.report_date)) AS peak_date, max(load) AS peak
    FROM high h ASOF JOIN starts s ON h.state_code = s.state_code AND h.report_date >= s.surge_start
    GROUP BY h.state_code, surge_start
)
SELECT state_code, surge_start, surge_end, peak_date, floor(peak * 100 + 0.5) / 100 AS peak_hospitalized,
       (SELECT count(DISTINCT o.state_code) FROM surges o WHERE s.peak_date BETWEEN o.surge_start AND o.surge_end) AS states_in_surge
FROM surges s
