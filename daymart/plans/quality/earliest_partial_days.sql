SELECT
    location_name,
    (rank() OVER (PARTITION BY location_name ORDER BY valid_date))::INTEGER AS day_rank,
    valid_date, hours_observed,
    count(*) OVER (PARTITION BY location_name) AS partial_days
FROM $build_daily_conditions
WHERE hours_observed < 20
QUALIFY day_rank <= 3
