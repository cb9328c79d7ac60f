SELECT
    location_name,
    max(ingested_at) AS last_ingested_at,
    date_diff('microsecond', last_ingested_at, TIMESTAMP '2025-10-28 06:30') / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 8 THEN 'pass' WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END AS status
FROM locations
LEFT JOIN raw_weather_hourly USING (location_name)
GROUP BY location_name
