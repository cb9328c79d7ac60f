FROM forecast_versions
QUALIFY row_number() OVER (
    PARTITION BY location_name, valid_at ORDER BY ingested_at DESC, source_run_id DESC
) = 1
