SELECT DISTINCT
    run_id, source, ingested_at::DATE AS ingest_date, location_name, ingested_at,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM forecast_payloads
WHERE http_status = 200 AND body IS NOT NULL
