WITH before_deciding AS (
    SELECT forecast_versions.*
    FROM forecast_versions
    JOIN locations USING (location_name)
    WHERE timezone(timezone, timezone('UTC', ingested_at)) <= valid_at::DATE + INTERVAL 7 HOUR
),
raw_weather_hourly AS (WITH forecast_versions AS (FROM before_deciding) FROM $newest_versions)
SELECT
    user_id, ride_date, biked, regretted, coalesce(hours_observed, 0) AS hours_observed,
    daylight_temp_avg_c, commute_precip_prob_max, commute_wind_max_kmh, last_ingested_at
FROM $last_logs
JOIN user_profiles USING (user_id)
JOIN locations USING (location_name)
LEFT JOIN $build_daily_conditions AS mart
    ON mart.location_name = locations.location_name AND valid_date = ride_date
