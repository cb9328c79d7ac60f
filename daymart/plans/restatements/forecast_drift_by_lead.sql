SELECT
    location_name, (floor(lead_hours / 6) * 6)::BIGINT AS lead_from_hours, count(*) AS pairs,
    avg(abs(temp_error)) AS temp_mae, sqrt(avg(temp_error ** 2)) AS temp_rmse,
    avg(abs(rain_error)) AS rain_mae, avg(abs(wind_error)) AS wind_mae
FROM $forecast_pairs
GROUP BY ALL
