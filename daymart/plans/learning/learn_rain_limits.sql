WITH examples AS (
    SELECT
        user_id, biked, commute_precip_prob_max AS rain,
        coalesce(max_bike_precip_prob, 40) AS current_limit
    FROM $last_logs
    JOIN user_profiles USING (user_id)
    JOIN $build_daily_conditions AS mart
        ON mart.location_name = user_profiles.location_name AND valid_date = ride_date
    WHERE biked IS NOT NULL AND rain BETWEEN 0 AND 100
)
SELECT
    user_id, count(*) AS examples, current_limit, tried::INTEGER AS learned_limit,
    count(*) FILTER (biked <> (rain <= current_limit)) AS current_errors,
    count(*) FILTER (biked <> (rain <= tried)) AS learned_errors
FROM examples, range(101) AS limits (tried)
GROUP BY user_id, current_limit, tried
HAVING count(*) >= 5
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY learned_errors, abs(tried - current_limit), tried
) = 1
