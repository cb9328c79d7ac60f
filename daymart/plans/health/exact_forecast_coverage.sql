-- The true numbers that approx_forecast_coverage estimates.
SELECT
    ingest_date,
    count(*) FILTER (ingested_at::DATE = ingest_date) AS rows_delivered,
    count(DISTINCT location_name) FILTER (ingested_at::DATE = ingest_date) AS locations_day,
    count(DISTINCT (location_name, valid_at)) FILTER (ingested_at::DATE = ingest_date) AS hours_day,
    count(DISTINCT location_name) AS locations_week,
    count(DISTINCT (location_name, valid_at)) AS hours_week
FROM (SELECT DISTINCT ingested_at::DATE AS ingest_date FROM forecast_versions)
JOIN forecast_versions ON ingested_at::DATE BETWEEN ingest_date - 6 AND ingest_date
GROUP BY ingest_date
