WITH runs AS (
    SELECT *, max(finished_at) FILTER (status = 'success') OVER (PARTITION BY source)
        AS last_success_at
    FROM $run_ledger
),
sources AS (
    SELECT source, last_success_at, count(*) FILTER (
        status = 'failed' AND finished_at > coalesce(last_success_at, '-infinity')
    ) AS failures
    FROM runs
    GROUP BY ALL
)
SELECT
    source, kind, last_success_at,
    date_diff('microsecond', last_success_at, TIMESTAMP '2025-10-28 06:30') / 3.6e9 AS age_hours,
    CASE
        WHEN kind IS NULL THEN 'unregistered'
        WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
        WHEN age_hours > warn_after_hours THEN 'warn'
        ELSE 'pass'
    END AS status,
    coalesce(failures, 0) AS failures_since
FROM sources
FULL JOIN source_registry USING (source)
