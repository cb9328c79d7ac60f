SELECT
    source, run_id, started_at, finished_at, status, rows_written, message,
    row_number() OVER (ORDER BY started_at DESC, run_id DESC) = 1 AS newest_overall
FROM $run_ledger
QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, run_id DESC) = 1
