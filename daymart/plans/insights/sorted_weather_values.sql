-- All values of each group, in order: what approx_weather_percentiles estimates the quantiles of.
SELECT timezone, valid_hour, measure, list_sort(list(value)) AS sorted_values
FROM $stage_hourly
JOIN locations USING (location_name), LATERAL (VALUES
    ('temperature_c', temperature_c, true),
    ('precipitation_prob', precipitation_prob, precipitation_prob BETWEEN 0 AND 100),
    ('wind_speed_kmh', wind_speed_kmh, wind_speed_kmh >= 0)
) AS measures (measure, value, sound)
WHERE sound
GROUP BY ALL
