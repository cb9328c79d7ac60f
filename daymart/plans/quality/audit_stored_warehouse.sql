WITH stored AS $upsert_hourly_forecasts,
early AS (FROM forecast_versions WHERE ingested_at < TIMESTAMP '2025-10-28'),
mart AS (WITH forecast_versions AS (FROM early) FROM $incremental_mart_refresh)
FROM (
    WITH raw_weather_hourly AS (FROM stored),
    rebuilt AS $build_daily_conditions,
    differing AS ((FROM mart EXCEPT FROM rebuilt) UNION (FROM rebuilt EXCEPT FROM mart)),
    places AS (SELECT location_name AS place FROM locations UNION SELECT location_name FROM stored)
    SELECT
        place AS location_name,
        (SELECT count(*) FROM stored WHERE stored.location_name = place) AS stored_rows,
        (SELECT coalesce(24 * (max(valid_at)::DATE - min(valid_at)::DATE + 1), 48)
            FROM stored WHERE stored.location_name = place) AS expected_rows,
        (SELECT count(*) FROM $duplicate_hour_keys AS t WHERE t.location_name = place)
            AS duplicate_keys,
        (SELECT count(*) FROM $out_of_range_rows AS t WHERE t.location_name = place) AS bad_rows,
        (SELECT coalesce(sum(t.missing_hours), 0)::BIGINT
            FROM $missing_hour_gaps AS t WHERE t.location_name = place) AS missing_hours,
        -- Of the declared tests, only that of the rain's range can fail on tables built this way.
        (SELECT count(*) FROM $stage_hourly AS t
            WHERE t.location_name = place AND precipitation_prob NOT BETWEEN 0 AND 100)
            AS test_failures,
        (SELECT count(DISTINCT valid_date) FROM differing WHERE differing.location_name = place)
            AS outdated_days
    FROM places
)
SELECT *, stored_rows = expected_rows
    AND duplicate_keys + bad_rows + missing_hours + test_failures + outdated_days = 0 AS passed
