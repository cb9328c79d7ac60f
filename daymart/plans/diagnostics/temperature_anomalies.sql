WITH complete AS (FROM $build_daily_conditions WHERE hours_observed >= 20)
SELECT
    days.location_name, days.valid_date, days.temp_avg_c,
    count(earlier.valid_date) AS baseline_days,
    CASE WHEN baseline_days >= 5
        THEN list_sort(list(earlier.temp_avg_c))[(baseline_days + 1) // 2] END AS baseline_c,
    round(days.temp_avg_c - baseline_c, 1) + 0 AS deviation_c,
    coalesce(abs(deviation_c) > 10, false) AS is_anomaly
FROM complete AS days
LEFT JOIN complete AS earlier
    ON earlier.location_name = days.location_name
    AND days.valid_date - earlier.valid_date BETWEEN 1 AND 14
GROUP BY days.location_name, days.valid_date, days.temp_avg_c
