WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_name, valid_at) AS copy
    FROM raw_weather_hourly
)
SELECT
    valid_at::DATE AS valid_date, test_name, column_name,
    count(*) AS rows_tested, count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM numbered, LATERAL (VALUES
    ('not_null', 'temperature_c', temperature_c IS NULL),
    ('not_null', 'precipitation_prob', precipitation_prob IS NULL),
    ('not_null', 'wind_speed_kmh', wind_speed_kmh IS NULL),
    ('accepted_range', 'temperature_c', abs(temperature_c) > 60),
    ('accepted_range', 'precipitation_prob', precipitation_prob < 0 OR precipitation_prob > 100),
    ('accepted_range', 'wind_speed_kmh', wind_speed_kmh < 0),
    ('unique_combination', 'location_name,valid_at', copy = 2)
) AS tests (test_name, column_name, fails)
GROUP BY valid_date, test_name, column_name
