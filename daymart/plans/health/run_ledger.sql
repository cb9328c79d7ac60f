WITH openings AS (
    SELECT run_id, arg_max(source, event_at) AS source, max(event_at) AS started_at
    FROM run_events
    WHERE status = 'running'
    GROUP BY run_id
)
SELECT
    openings.*, event_at AS finished_at, coalesce(closings.status, 'running') AS status,
    rows_written, left(message, 500) AS message
FROM openings
LEFT JOIN (FROM run_events WHERE status IN ('success', 'failed')) AS closings
    ON closings.run_id = openings.run_id AND event_at >= started_at
QUALIFY row_number() OVER (PARTITION BY openings.run_id ORDER BY event_at DESC, closings.status) = 1
