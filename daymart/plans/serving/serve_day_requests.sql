WITH requests AS (
    SELECT DISTINCT location_name, local_date AS target_date
    FROM $leave_by_times JOIN user_profiles USING (user_id)
)
SELECT
    requests.location_name, target_date,
    CASE WHEN NOT gate_open THEN 'refused' WHEN hours_observed IS NULL THEN 'missing' ELSE 'ok' END
        AS status,
    failed_checks, temp_min_c, temp_max_c, daylight_temp_avg_c, daylight_precip_prob_max,
    commute_precip_prob_max, commute_wind_max_kmh, wind_max_kmh, hours_observed,
    bike_answer, bike_reasons, run_answer, run_reasons
FROM requests
JOIN $quality_gate USING (location_name)
LEFT JOIN $default_verdicts AS days
    ON days.location_name = requests.location_name AND valid_date = target_date AND gate_open
