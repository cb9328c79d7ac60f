SELECT
    run_id, ingested_at::DATE AS ingest_date, location_name,
    document IS NOT NULL AS readable,
    CASE WHEN json_type(document, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif((document -> 'latitude')::DOUBLE, 'NaN'::DOUBLE) END AS latitude,
    CASE WHEN json_type(document, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif((document -> 'longitude')::DOUBLE, 'NaN'::DOUBLE) END AS longitude,
    CASE WHEN json_type(document, '$.timezone') = 'VARCHAR'
        THEN document ->> 'timezone' END AS timezone,
    CASE WHEN json_type(document, '$.hourly_units.temperature_2m') = 'VARCHAR'
        THEN document ->> '$.hourly_units.temperature_2m' END AS temperature_unit,
    len(json_extract(document, '$.hourly.time[*]'))::INTEGER AS time_count
FROM $payload_documents
WHERE http_status = 200 AND body IS NOT NULL
