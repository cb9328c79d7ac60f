-- Each earlier version of an hour, with its lead and its differences from the final version.
WITH ranked AS (
    SELECT
        *,
        CASE WHEN precipitation_prob BETWEEN 0 AND 100 THEN precipitation_prob END AS rain,
        CASE WHEN wind_speed_kmh >= 0 THEN wind_speed_kmh END AS wind
    FROM (SELECT DISTINCT * FROM forecast_versions WHERE abs(temperature_c) <= 60)
    JOIN locations USING (location_name)
)
SELECT
    location_name,
    date_diff('microsecond', timezone(timezone, timezone('UTC', ingested_at)), valid_at) / 3.6e9
        AS lead_hours,
    first_value(temperature_c) OVER newest_first - temperature_c AS temp_error,
    first_value(rain) OVER newest_first - rain AS rain_error,
    first_value(wind) OVER newest_first - wind AS wind_error
FROM ranked
WINDOW newest_first AS (
    PARTITION BY location_name, valid_at ORDER BY ingested_at DESC, source_run_id DESC
)
QUALIFY row_number() OVER newest_first > 1 AND lead_hours >= 0
