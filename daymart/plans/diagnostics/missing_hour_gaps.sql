WITH covered AS (
    SELECT DISTINCT location_name, date_trunc('hour', valid_at) AS hour FROM $stage_hourly
),
missing AS (
    SELECT location_name, hour, hour - to_hours(
        row_number() OVER (PARTITION BY location_name ORDER BY hour)
    ) AS gap, count(*) OVER (PARTITION BY location_name, hour::DATE) AS missing_that_day
    FROM (
        SELECT location_name, unnest(range(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM covered
        GROUP BY location_name
    )
    ANTI JOIN covered USING (location_name, hour)
)
SELECT
    location_name, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS missing_hours,
    count(DISTINCT hour::DATE) FILTER (missing_that_day = 24) AS whole_days
FROM missing
GROUP BY location_name, gap
