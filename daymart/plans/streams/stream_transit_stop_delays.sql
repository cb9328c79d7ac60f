SELECT
    trip_id, stop_sequence, location_name, route_name, stop_code, delay_seconds, feed_at, update_id
FROM (
    SELECT
        *, unnest(stop_updates, recursive := true), generate_subscripts(stop_updates, 1) AS position
    FROM transit_updates
)
WHERE stop_sequence IS NOT NULL AND delay_seconds IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_sequence ORDER BY feed_at DESC, update_id DESC, position DESC
) = 1
