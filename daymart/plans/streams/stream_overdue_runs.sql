SELECT DISTINCT run_id, event_at AS started_at, source, event_at + INTERVAL 120 SECOND AS deadline
FROM run_events AS opening
WHERE status = 'running' AND deadline < TIMESTAMP '2025-10-28 06:30' AND NOT EXISTS (
    FROM run_events AS closing
    WHERE closing.run_id = opening.run_id AND closing.status IN ('success', 'failed')
        AND closing.event_at BETWEEN opening.event_at AND opening.event_at + INTERVAL 120 SECOND
)
