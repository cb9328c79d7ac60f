SELECT
    location_name, valid_at, valid_at::DATE AS valid_date, hour(valid_at) AS valid_hour,
    temperature_c, precipitation_prob, wind_speed_kmh, ingested_at, source_run_id
FROM raw_weather_hourly
WHERE temperature_c BETWEEN -60 AND 60
