WITH trips AS (
    SELECT *, date_trunc('hour', timezone(timezone, timezone('UTC', feed_at))) AS valid_at
    FROM $delayed_updates
    LEFT JOIN locations USING (location_name)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY feed_at DESC, update_id DESC) = 1
),
forecast_versions AS $stage_hourly
SELECT
    location_name, route_name,
    CASE WHEN precipitation_prob IS NULL THEN 'unknown' WHEN precipitation_prob > 40 THEN 'wet'
        ELSE 'dry' END AS weather,
    count(*) AS trips, count(*) FILTER (delay > 300) AS late_trips, avg(delay) AS avg_delay_seconds
FROM trips
LEFT JOIN $newest_versions USING (location_name, valid_at)
GROUP BY ALL
