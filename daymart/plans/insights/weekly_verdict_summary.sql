SELECT
    date_trunc('week', valid_date)::DATE AS week_start, scope, scope_name,
    count(*) AS location_days,
    count(*) FILTER (bike_answer) AS bike_days,
    count(*) FILTER (run_answer) AS run_days,
    count(*) FILTER (commute_precip_prob_max > 40) AS too_wet,
    count(*) FILTER (commute_wind_max_kmh > 35) AS too_windy,
    count(*) FILTER (daylight_temp_avg_c < 4) AS too_cold,
    count(*) FILTER (daylight_temp_avg_c > 30) AS too_hot
FROM $default_verdicts
JOIN locations USING (location_name), LATERAL (
    VALUES ('location', location_name), ('timezone', timezone), ('all', 'all')
) AS scopes (scope, scope_name)
GROUP BY ALL
