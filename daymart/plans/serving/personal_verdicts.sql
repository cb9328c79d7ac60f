WITH limited_days AS (
    SELECT
        *,
        coalesce(max_bike_precip_prob, 40) AS rain_limit,
        coalesce(max_bike_wind_kmh, 35) AS wind_limit,
        coalesce(min_run_temp_c, 4) AS cold_limit,
        coalesce(max_run_temp_c, 30) AS heat_limit
    FROM user_profiles
    JOIN $build_daily_conditions USING (location_name)
)
SELECT user_id, valid_date, location_name, bike_answer, bike_reasons, run_answer, run_reasons
FROM $verdicts_under_limits
