WITH judged AS (
    SELECT *, coalesce(
        abs(temperature_c) <= 60 AND coalesce(precipitation_prob, 0) BETWEEN 0 AND 100
            AND coalesce(wind_speed_kmh, 0) >= 0,
        false
    ) AS sound
    FROM raw_weather_hourly
)
SELECT * EXCLUDE (sound), CASE
    WHEN NOT sound THEN 'out_of_range'
    WHEN row_number() OVER (
        PARTITION BY location_name, valid_at, sound ORDER BY ingested_at DESC, source_run_id DESC
    ) = 1 THEN 'kept'
    ELSE 'surplus'
END AS disposition
FROM judged
