WITH trials AS (
    SELECT
        location_name, rains.rain_limit, winds.wind_limit::DOUBLE AS wind_limit, bike_answer,
        rain <= rains.rain_limit AND wind <= winds.wind_limit AS yes
    FROM $default_verdicts,
        unnest([20, 30, 40, 50, 60]) AS rains (rain_limit),
        unnest([25, 30, 35, 40, 45]) AS winds (wind_limit)
)
SELECT
    location_name, rain_limit, wind_limit, count(*) AS total_days,
    count(*) FILTER (yes) AS yes_days, count(*) FILTER (yes <> bike_answer) AS changed_days
FROM trials
GROUP BY ALL
