-- One row per run, with its arrays and whether it is sound.
WITH arrays AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(entry, '"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d)?)?"')
                THEN try_cast(entry ->> '$' AS TIMESTAMP) END
            FOR entry IN json_extract(document, '$.hourly.time[*]')
        ] AS times,
        json_extract(document, '$.hourly.temperature_2m[*]') AS temperatures,
        json_extract(document, '$.hourly.precipitation_probability[*]') AS rains,
        json_extract(document, '$.hourly.wind_speed_10m[*]') AS winds,
        json_type(document, [
            '$.hourly.time', '$.hourly.temperature_2m',
            '$.hourly.precipitation_probability', '$.hourly.wind_speed_10m'
        ]) AS kinds
    FROM $payload_documents
)
SELECT *, coalesce(
    document IS NOT NULL
    AND coalesce(json_type(document, '$.hourly'), 'NULL') IN ('OBJECT', 'NULL')
    AND [kind FOR kind IN kinds IF kind NOT IN ('ARRAY', 'NULL')] = []
    AND list_unique(times) = len(times)
    AND [
        entry FOR entry IN temperatures || rains || winds
        IF json_type(entry) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
    ] = []
    AND [
        entry FOR entry IN rains[1:len(times)]
        IF NOT isnan(try_cast(entry AS DOUBLE))
            AND try_cast(try_cast(entry AS DOUBLE) AS INTEGER) IS NULL
    ] = [],
    false
) AS sound
FROM arrays
