-- What ingest_forecasts returns, without the wording of its messages.
SELECT
    run_id, location_name, if(sound, 'success', 'failed') AS status,
    if(sound, len(times), 0)::INTEGER AS rows_written,
    coalesce(hours, 0)::INTEGER AS rows_current
FROM $judged_runs
LEFT JOIN (
    SELECT source_run_id AS run_id, count(*) AS hours FROM $replay_archive GROUP BY ALL
) USING (run_id)
