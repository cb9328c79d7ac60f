WITH failures AS (
    SELECT location_name, check_name, count(*) OVER (PARTITION BY location_name) = 1 AS only_cause
    FROM $quality_report
    WHERE status = 'FAIL'
)
SELECT
    check_name,
    count(DISTINCT location_name) AS locations_refused,
    count(user_id) AS people_refused,
    count(DISTINCT location_name) FILTER (only_cause) AS locations_regained,
    count(user_id) FILTER (only_cause) AS people_regained
FROM failures
LEFT JOIN user_profiles USING (location_name)
GROUP BY check_name
