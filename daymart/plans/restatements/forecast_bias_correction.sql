WITH errors AS $forecast_pairs,
fits AS (
    SELECT
        location_name, count(*) AS pairs,
        regr_intercept(temp_error, lead_hours) AS intercept_c,
        regr_slope(temp_error, lead_hours) AS slope_c_per_hour
    FROM errors
    GROUP BY ALL
    HAVING pairs >= 30 AND count(DISTINCT lead_hours) > 1
)
SELECT
    fits.*,
    sqrt(avg(temp_error ** 2)) AS rmse_before,
    sqrt(avg((temp_error - intercept_c - slope_c_per_hour * lead_hours) ** 2)) AS rmse_after
FROM fits
JOIN errors USING (location_name)
GROUP BY ALL
