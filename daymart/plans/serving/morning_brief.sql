WITH requests AS (
    SELECT location_name, gate_open, today + unnest([0, 1, 2]) AS target_date
    FROM $local_todays
    JOIN $quality_gate USING (location_name)
)
SELECT
    requests.location_name, target_date,
    CASE WHEN NOT gate_open THEN 'refused' WHEN valid_date IS NULL THEN 'missing' ELSE 'ok' END
        AS status,
    requests.location_name || ' — ' || strftime(target_date, '%A %d %B %Y') AS heading,
    printf(
        '%.1f–%.1f°C, peak rain chance %s%%, max wind %s km/h', temp_min_c, temp_max_c,
        coalesce(daylight_precip_prob_max::VARCHAR, 'None'),
        coalesce(printf('%.1f', wind_max_kmh), 'None')
    ) AS summary,
    bike_answer,
    if(bike_answer, 'YES  ', 'NO   ') || rpad('bike to work?', 23, ' ') || bike_reasons
        AS bike_line,
    run_answer,
    if(run_answer, 'YES  ', 'NO   ') || rpad('run outside?', 23, ' ') || run_reasons AS run_line
FROM requests
LEFT JOIN $default_verdicts AS days
    ON days.location_name = requests.location_name AND valid_date = target_date AND gate_open
