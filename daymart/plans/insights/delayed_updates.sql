SELECT DISTINCT
    update_id, location_name, coalesce(route_name, '') AS route_name, trip_id, feed_at, received_at,
    [stop.delay_seconds FOR stop IN stop_updates IF stop.delay_seconds IS NOT NULL][1] AS delay
FROM transit_updates
WHERE delay IS NOT NULL
