SELECT run_id, rows_found, status AS ledger_status, rows_written AS rows_reported, CASE
    WHEN status IS NULL THEN 'not_in_ledger'
    WHEN status <> 'success' THEN 'not_successful'
    WHEN rows_written IS DISTINCT FROM rows_found THEN 'count_mismatch'
END AS problem
FROM (
    SELECT source_run_id AS run_id, count(*) AS rows_found
    FROM (SELECT DISTINCT * FROM forecast_versions)
    GROUP BY ALL
)
LEFT JOIN $run_ledger USING (run_id)
WHERE problem IS NOT NULL
