SELECT
    location_name,
    ingested_at + INTERVAL 24 HOUR AS stale_from,
    lead(ingested_at) OVER (PARTITION BY location_name ORDER BY ingested_at) AS recovered_at,
    date_diff('microsecond', stale_from, coalesce(recovered_at, '2025-10-28 06:30')) / 3.6e9
        AS stale_hours
FROM (SELECT DISTINCT location_name, ingested_at FROM forecast_versions)
WHERE ingested_at <= TIMESTAMP '2025-10-28 06:30'
QUALIFY stale_hours > 0
