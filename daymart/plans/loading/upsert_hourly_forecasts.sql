FROM raw_weather_hourly ANTI JOIN forecast_versions USING (location_name, valid_at)
UNION ALL
FROM $newest_versions
