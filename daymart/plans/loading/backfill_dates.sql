WITH forecast_versions AS (
    FROM $replay_archive AS archived
    WHERE valid_at::DATE BETWEEN DATE '2025-10-25' AND DATE '2025-10-26' AND NOT EXISTS (
        FROM raw_weather_hourly AS stored
        WHERE stored.location_name = archived.location_name AND stored.valid_at = archived.valid_at
            AND stored.ingested_at > archived.ingested_at
    )
)
FROM $incremental_mart_refresh
