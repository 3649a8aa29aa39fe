-- Extended stays per check-in month and fate in the trend table.
SELECT srch_ci[1:7] AS check_in_month,
    CASE WHEN mean IS NULL THEN 'no_weather'
        WHEN check_in_temperature IS NULL OR check_out_temperature IS NULL THEN 'no_endpoint'
        WHEN abs(round(mean, 10)) >= 9.995 THEN 'mean_overflow'
        WHEN abs(check_in_temperature - check_out_temperature) >= 9.995 THEN 'kept_null_trend'
        ELSE 'kept' END AS outcome,
    count(*) AS stays
FROM long_stay_weather GROUP BY ALL
