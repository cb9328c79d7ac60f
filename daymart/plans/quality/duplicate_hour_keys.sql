SELECT
    location_name, valid_at, count(*) AS row_count, count(DISTINCT source_run_id) AS run_count,
    count(DISTINCT [temperature_c, precipitation_prob, wind_speed_kmh]) AS distinct_values,
    last(source_run_id ORDER BY ingested_at, source_run_id) AS newest_run_id
FROM raw_weather_hourly
GROUP BY ALL
HAVING row_count > 1
