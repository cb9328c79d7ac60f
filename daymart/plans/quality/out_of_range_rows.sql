SELECT *, concat_ws(
    ', ',
    CASE WHEN temperature_c IS NULL THEN 'temperature_null' END,
    CASE WHEN abs(temperature_c) > 60 THEN 'temperature_range' END,
    CASE WHEN precipitation_prob < 0 OR precipitation_prob > 100 THEN 'rain_range' END,
    CASE WHEN wind_speed_kmh < 0 THEN 'wind_negative' END
) AS problems
FROM raw_weather_hourly
WHERE problems <> ''
