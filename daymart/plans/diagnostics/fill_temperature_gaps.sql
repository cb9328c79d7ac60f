WITH kept AS (
    SELECT location_name, valid_at, last(temperature_c ORDER BY ingested_at, source_run_id) AS value
    FROM $stage_hourly
    WHERE valid_at = date_trunc('hour', valid_at)
    GROUP BY ALL
),
every_hour AS (
    SELECT
        location_name,
        unnest(generate_series(min(valid_at), max(valid_at), INTERVAL 1 HOUR)) AS hour
    FROM kept
    GROUP BY location_name
),
framed AS (
    SELECT
        every_hour.*, earlier.value AS low, later.value AS high,
        date_diff('hour', earlier.valid_at, hour) AS step,
        date_diff('hour', earlier.valid_at, later.valid_at) AS span
    FROM every_hour
    ASOF JOIN kept AS earlier
        ON earlier.location_name = every_hour.location_name AND hour >= earlier.valid_at
    ASOF JOIN kept AS later
        ON later.location_name = every_hour.location_name AND hour <= later.valid_at
)
SELECT
    location_name, hour AS valid_at,
    CASE
        WHEN span = 0 THEN low
        WHEN span <= 4 THEN round((low + (high - low) * step / span)::DECIMAL(18, 9), 2)::DOUBLE
    END AS temperature_c,
    CASE WHEN span = 0 THEN 'stored' WHEN span <= 4 THEN 'filled' ELSE 'missing' END AS origin
FROM framed
