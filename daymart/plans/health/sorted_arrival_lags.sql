-- All lags of each group, in order: what approx_arrival_lag estimates the quantiles of.
WITH items (source, happened_at, arrived_at) AS (
    SELECT 'air_quality', measured_at, min(ingested_at)
    FROM air_quality_readings
    GROUP BY station_id, pollutant, measured_at
    UNION ALL
    SELECT 'transit', min(feed_at), min(received_at)
    FROM transit_updates
    GROUP BY update_id
)
SELECT
    source, happened_at::DATE AS event_date,
    list_sort(list(date_diff('microsecond', happened_at, arrived_at) / 1e6)) AS sorted_values
FROM items
GROUP BY ALL
