-- What fetch_forecasts returns, without the wording of its errors.
WITH recorded AS (
    SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY ingested_at, run_id) AS attempt
    FROM (SELECT DISTINCT * FROM forecast_payloads)
),
tries AS (
    SELECT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS ok
    FROM (SELECT location_name, unnest([1, 2, 3, 4]) AS attempt FROM locations)
    LEFT JOIN recorded USING (location_name, attempt)
)
SELECT
    location_name, attempt::INTEGER AS attempts, if(ok, 'success', 'failed') AS status,
    http_status, CASE WHEN ok THEN body END AS body
FROM tries
WHERE ok OR attempt = 4
QUALIFY attempt = min(attempt) OVER (PARTITION BY location_name)
