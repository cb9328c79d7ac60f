WITH all_series AS (
    SELECT ingested_at, document, unnest(list_distinct(json_keys(document, '$.hourly'))) AS series
    FROM $payload_documents
),
described AS (
    SELECT
        ingested_at::DATE AS ingest_date, series,
        if(
            json_type(document -> 'hourly_units' -> series) = 'VARCHAR',
            document -> 'hourly_units' ->> series, ''
        ) AS unit,
        coalesce(json_array_length(document -> 'hourly' -> series), 0) AS entries,
        coalesce(json_array_length(document, '$.hourly.time'), 0) AS times
    FROM all_series
    WHERE series <> 'time'
)
SELECT
    ingest_date, series, unit, count(*) AS payloads,
    count(*) FILTER (entries < times) AS short_arrays,
    count(*) FILTER (entries > times) AS long_arrays,
    (series, unit) IN (
        ('temperature_2m', '°C'), ('precipitation_probability', '%'), ('wind_speed_10m', 'km/h')
    ) AS expected
FROM described
GROUP BY ingest_date, series, unit
