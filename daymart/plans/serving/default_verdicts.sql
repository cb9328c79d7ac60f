WITH limited_days AS (
    SELECT *, 40 AS rain_limit, 35 AS wind_limit, 4 AS cold_limit, 30 AS heat_limit
    FROM $build_daily_conditions
)
FROM $verdicts_under_limits
