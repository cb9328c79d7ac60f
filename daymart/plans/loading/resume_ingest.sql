SELECT
    run_id,
    coalesce(ledger.status, 'unseen') AS earlier_status,
    CASE WHEN earlier_status = 'success' THEN 'skipped' WHEN sound THEN 'success' ELSE 'failed' END
        AS outcome,
    if(outcome = 'success', len(times), 0)::INTEGER AS rows_written
FROM $judged_runs
LEFT JOIN $run_ledger AS ledger USING (run_id)
