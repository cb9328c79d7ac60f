WITH days AS (
    SELECT
        source, started_at::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (status = 'success') AS succeeded,
        count(*) FILTER (status = 'failed') AS failed,
        count(*) FILTER (status = 'running') AS unfinished,
        coalesce(sum(rows_written) FILTER (status = 'success'), 0)::BIGINT AS rows_written,
        list_sort(
            list(date_diff('microsecond', started_at, finished_at) / 1e6)
            FILTER (status <> 'running')
        ) AS seconds
    FROM $run_ledger
    GROUP BY source, run_date
)
SELECT
    * EXCLUDE (seconds),
    succeeded / len(seconds) AS success_rate,
    seconds[(len(seconds) + 1) // 2] AS median_seconds,
    seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds,
    seconds[-1] AS max_seconds
FROM days
