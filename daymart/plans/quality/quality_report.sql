WITH mart AS $build_daily_conditions,
places AS (SELECT location_name AS scope, today FROM $local_todays),
figures AS (
    SELECT
        scope, today,
        (SELECT age_hours FROM $source_freshness WHERE location_name = scope) AS age,
        (SELECT count(*) FROM mart WHERE location_name = scope AND valid_date = today) AS todays,
        (
            SELECT list(valid_date || '=' || hours_observed ORDER BY valid_date)
            FROM mart WHERE location_name = scope AND hours_observed < 20
        ) AS partial,
        (SELECT count(*) FROM $out_of_range_rows WHERE location_name = scope) AS bad,
        (SELECT count(*) FROM $duplicate_hour_keys WHERE location_name = scope) AS repeated
    FROM places
)
SELECT * RENAME (scope AS location_name) FROM $check_results
