WITH raw_weather_hourly AS $newest_versions
SELECT
    location_name, valid_date, hours_observed, last_ingested_at,
    bike_answer, bike_reasons, run_answer, run_reasons
FROM $default_verdicts
