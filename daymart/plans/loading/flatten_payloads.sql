SELECT
    location_name,
    times[position] AS valid_at,
    nullif(temperatures[position]::DOUBLE, 'NaN'::DOUBLE) AS temperature_c,
    round_even(nullif(rains[position]::DOUBLE, 'NaN'::DOUBLE), 0)::INTEGER AS precipitation_prob,
    nullif(winds[position]::DOUBLE, 'NaN'::DOUBLE) AS wind_speed_kmh,
    ingested_at,
    run_id AS source_run_id
FROM (SELECT *, generate_subscripts(times, 1) AS position FROM $judged_runs WHERE sound)
