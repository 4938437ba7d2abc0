SELECT state, date, positive, negative,
       "hospitalizedCurrently" AS hospitalized_currently, "hospitalizedCumulative" AS hospitalized_cumulative,
       "inIcuCurrently" AS in_icu_currently, "onVentilatorCurrently" AS on_ventilator_currently,
       death, "totalTestResults" AS total_test_results, "positiveRate" AS positive_rate
FROM state_feed
