SELECT
    location_name, bike_answer AS advised, biked,
    count(*) AS logged_days, count(DISTINCT logs.user_id) AS people,
    count(regretted) AS answered_days, count(*) FILTER (regretted) AS regretted_days,
    avg(regretted::INTEGER) AS regret_rate
FROM $last_logs AS logs
JOIN $personal_verdicts AS advice ON advice.user_id = logs.user_id AND valid_date = ride_date
WHERE biked IS NOT NULL
GROUP BY ALL
