SELECT
    location_name, route_name,
    time_bucket(INTERVAL 10 MINUTE, feed_at) - to_minutes(back) AS window_start,
    count(*) AS updates, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM $delayed_updates, unnest([0, 10, 20]) AS steps (back)
WHERE received_at <= feed_at + INTERVAL 10 MINUTE
GROUP BY ALL
