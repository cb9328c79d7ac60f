SELECT
    location_name, ingested_at::DATE AS ingest_date, count(*) AS rows_seen,
    rows_seen - count(*) FILTER (
        abs(temperature_c) <= 60 AND coalesce(precipitation_prob, 0) BETWEEN 0 AND 100
            AND coalesce(wind_speed_kmh, 0) >= 0
    ) AS bad_rows,
    rows_seen - count(precipitation_prob) AS null_rain_rows,
    rows_seen - count(wind_speed_kmh) AS null_wind_rows,
    max(ingested_at) AS last_ingested_at, if(bad_rows > 0, 'FAIL', 'PASS') AS status
FROM (SELECT DISTINCT * FROM forecast_versions)
GROUP BY location_name, ingest_date
