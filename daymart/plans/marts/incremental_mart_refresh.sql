WITH merged AS $upsert_hourly_forecasts
FROM (WITH raw_weather_hourly AS (FROM merged) FROM $build_daily_conditions)
