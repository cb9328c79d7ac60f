WITH mornings AS (
    SELECT location_name, timezone, unnest(generate_series(
        TIMESTAMP '2025-10-15 06:30', TIMESTAMP '2025-10-28 06:30', INTERVAL 1 DAY
    )) AS checked_at
    FROM locations
),
known AS (
    SELECT mornings.*, versions.* EXCLUDE (location_name)
    FROM mornings
    LEFT JOIN forecast_versions AS versions
        ON versions.location_name = mornings.location_name AND ingested_at <= checked_at
    QUALIFY row_number() OVER (
        PARTITION BY mornings.location_name, checked_at, valid_at
        ORDER BY ingested_at DESC, source_run_id DESC
    ) = 1
),
judged AS (
    SELECT
        location_name, checked_at, count(valid_at) AS hours_stored,
        hours_stored - count(*) FILTER (
            abs(temperature_c) <= 60 AND coalesce(precipitation_prob, 0) BETWEEN 0 AND 100
                AND coalesce(wind_speed_kmh, 0) >= 0
        ) AS bad_rows,
        concat_ws(
            ', ',
            if(max(ingested_at) > checked_at - INTERVAL 24 HOUR, NULL, 'freshness'),
            if(bool_or(
                abs(temperature_c) <= 60
                    AND valid_at::DATE = timezone(timezone, timezone('UTC', checked_at))::DATE
            ), NULL, 'today_present'),
            if(bad_rows = 0, NULL, 'value_ranges')
        ) AS failed
    FROM known
    GROUP BY location_name, checked_at
)
SELECT * EXCLUDE (failed), failed = '' AS gate_open, if(gate_open, 'none', failed) AS failed_checks
FROM judged
