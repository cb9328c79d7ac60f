WITH forecast_versions AS (FROM raw_weather_hourly),
suitable AS (
    SELECT *, coalesce(precipitation_prob, 0) AS rain
    FROM $newest_versions
    WHERE valid_at = date_trunc('hour', valid_at) AND hour(valid_at) BETWEEN 7 AND 20
        AND temperature_c BETWEEN 4 AND 30 AND rain BETWEEN 0 AND 100
)
SELECT
    one.location_name, one.valid_at::DATE AS valid_date, one.valid_at AS window_start,
    greatest(one.rain, two.rain) AS precip_prob_max,
    (one.temperature_c + two.temperature_c) / 2 AS temp_avg_c
FROM suitable AS one
JOIN suitable AS two
    ON two.location_name = one.location_name AND two.valid_at = one.valid_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY one.location_name, valid_date ORDER BY precip_prob_max, window_start
) = 1
