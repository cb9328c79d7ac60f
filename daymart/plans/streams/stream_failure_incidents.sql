WITH failures AS (
    SELECT *, coalesce(
        event_at > lag(event_at) OVER (PARTITION BY source ORDER BY event_at) + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM (SELECT DISTINCT * FROM run_events WHERE status = 'failed')
),
assigned AS (
    SELECT *, max(event_at) FILTER (opens) OVER (PARTITION BY source ORDER BY event_at)
        AS first_failure_at
    FROM failures
)
SELECT
    source, first_failure_at, max(event_at) AS last_failure_at,
    count(*) AS failures, count(DISTINCT run_id) AS runs_affected
FROM assigned
GROUP BY ALL
