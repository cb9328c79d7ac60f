SELECT
    user_id, people.location_name, today AS local_date, valid_date IS NOT NULL AS found,
    temp_min_c, temp_max_c, daylight_temp_avg_c, daylight_precip_prob_max,
    commute_precip_prob_max, commute_wind_max_kmh, wind_max_kmh, hours_observed
FROM user_profiles AS people
LEFT JOIN $local_todays USING (location_name)
LEFT JOIN $build_daily_conditions AS mart
    ON mart.location_name = people.location_name AND valid_date = today
