WITH staged AS $stage_hourly,
mart AS $build_daily_conditions,
results (model, test_name, column_name, rows_tested, failures) AS (
    SELECT 'stg_weather_hourly', 'not_null', 'valid_at', count(*), count(*) - count(valid_at)
    FROM staged
    UNION ALL
    SELECT 'stg_weather_hourly', 'not_null', 'location_name', count(*),
        count(*) - count(location_name)
    FROM staged
    UNION ALL
    SELECT 'stg_weather_hourly', 'accepted_range', 'temperature_c', count(*),
        count(*) FILTER (abs(temperature_c) > 60)
    FROM staged
    UNION ALL
    SELECT 'stg_weather_hourly', 'accepted_range', 'precipitation_prob', count(*),
        count(*) FILTER (precipitation_prob < 0 OR precipitation_prob > 100)
    FROM staged
    UNION ALL
    SELECT 'daily_conditions', 'not_null', 'valid_date', count(*), count(*) - count(valid_date)
    FROM mart
    UNION ALL
    SELECT 'daily_conditions', 'not_null', 'hours_observed', count(*),
        count(*) - count(hours_observed)
    FROM mart
    UNION ALL
    SELECT 'daily_conditions', 'unique_combination', 'location_name,valid_date',
        coalesce(sum(copies), 0)::BIGINT, count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM mart GROUP BY location_name, valid_date)
)
SELECT *, failures = 0 AS passed FROM results
