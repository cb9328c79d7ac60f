WITH delayed AS (
    SELECT
        calls.trip_id, calls.stop_sequence, calls.location_name, calls.route_name, station_id,
        scheduled_at, coalesce(board.delay_seconds, 0) AS delay_seconds,
        CASE
            WHEN board.stop_sequence IS NULL THEN 'none'
            WHEN board.stop_sequence = calls.stop_sequence THEN 'reported'
            ELSE 'carried'
        END AS delay_source
    FROM (SELECT DISTINCT * FROM transit_timetable WHERE scheduled_at IS NOT NULL) AS calls
    ASOF LEFT JOIN $stream_transit_stop_delays AS board
        ON calls.trip_id = board.trip_id AND calls.stop_sequence >= board.stop_sequence
)
SELECT *, max(scheduled_at + to_seconds(delay_seconds))
    OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS expected_at
FROM delayed
