WITH stations AS (
    SELECT
        station_id,
        date_diff('microsecond', max(ingested_at), TIMESTAMP '2025-10-28 06:30') / 3.6e9
            AS freshness,
        count(*) - count(*) FILTER (aqi BETWEEN 0 AND 500) AS value_ranges,
        count(*) FILTER (copy = 2) AS grain_unique
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, pollutant, measured_at, ingested_at)
            AS copy
        FROM air_quality_readings
    )
    GROUP BY station_id
),
judged AS (
    SELECT *, if(check_name = 'freshness', observed < coalesce(
        (SELECT error_after_hours FROM source_registry WHERE source = 'air_quality'), 24
    ), observed = 0) AS passed
    FROM (
        UNPIVOT stations ON freshness, value_ranges, grain_unique
        INTO NAME check_name VALUE observed
    )
)
SELECT *, if(passed, 'PASS', 'FAIL') AS status FROM judged
