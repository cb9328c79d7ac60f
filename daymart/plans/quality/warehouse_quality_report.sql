WITH mart AS $build_daily_conditions,
figures AS (
    SELECT
        'all' AS scope, DATE '2025-10-28' AS today,
        (
            SELECT date_diff('microsecond', max(ingested_at), TIMESTAMP '2025-10-28 06:30') / 3.6e9
            FROM raw_weather_hourly
        ) AS age,
        (SELECT count(*) FROM mart WHERE valid_date = DATE '2025-10-28') AS todays,
        (
            SELECT list(valid_date || '=' || hours_observed ORDER BY valid_date, location_name)
            FROM mart WHERE hours_observed < 20
        ) AS partial,
        (SELECT count(*) FROM $out_of_range_rows) AS bad,
        (SELECT count(*) FROM $duplicate_hour_keys) AS repeated
)
SELECT * EXCLUDE (scope) FROM $check_results
