SELECT *, count(*) OVER (PARTITION BY location_name, valid_at) AS versions_known
FROM (SELECT DISTINCT * FROM forecast_versions WHERE ingested_at <= TIMESTAMP '2025-10-22 06:00')
QUALIFY row_number() OVER (
    PARTITION BY location_name, valid_at ORDER BY ingested_at DESC, source_run_id DESC
) = 1
