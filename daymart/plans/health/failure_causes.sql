SELECT
    source,
    regexp_replace(split_part(coalesce(message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS cause,
    count(*) AS failures, min(finished_at) AS first_seen_at, max(finished_at) AS last_seen_at,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM $run_ledger
WHERE status = 'failed'
GROUP BY source, cause
