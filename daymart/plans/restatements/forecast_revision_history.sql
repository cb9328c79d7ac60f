WITH counted AS (
    SELECT *, [temperature_c, precipitation_prob, wind_speed_kmh] AS state
    FROM forecast_versions
    QUALIFY row_number() OVER (
        PARTITION BY location_name, valid_at, ingested_at ORDER BY source_run_id DESC
    ) = 1
),
marked AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY location_name, valid_at ORDER BY ingested_at) AS changed
    FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY location_name, valid_at ORDER BY ingested_at) AS revision
    FROM marked
)
SELECT
    location_name, valid_at, revision, temperature_c, precipitation_prob, wind_speed_kmh,
    min(ingested_at) AS known_from,
    lead(min(ingested_at)) OVER (PARTITION BY location_name, valid_at ORDER BY revision)
        AS known_until,
    arg_min(source_run_id, ingested_at) AS source_run_id,
    count(*) AS confirmations
FROM numbered
GROUP BY location_name, valid_at, revision, temperature_c, precipitation_prob, wind_speed_kmh
