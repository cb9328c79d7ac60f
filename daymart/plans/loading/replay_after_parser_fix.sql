WITH winners AS (
    SELECT
        hours.*,
        (document ->> '$.hourly_units.temperature_2m') = '°F' AS in_fahrenheit,
        coalesce(json_type(document, '$.hourly.wind_speed_10m'), 'NULL') = 'NULL' AS windless,
        json_extract(document, '$.hourly.windspeed_10m[*]')[list_position(times, valid_at)]
            AS former
    FROM $replay_archive AS hours
    JOIN $judged_runs AS runs ON run_id = source_run_id
)
SELECT
    location_name, valid_at, source_run_id,
    temperature_c AS old_temperature_c,
    if(
        in_fahrenheit,
        round(((temperature_c - 32) * 5 / 9)::DECIMAL(30, 9), 1)::DOUBLE,
        temperature_c
    ) AS new_temperature_c,
    wind_speed_kmh AS old_wind_speed_kmh,
    CASE
        WHEN NOT windless THEN wind_speed_kmh
        WHEN json_type(former) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN nullif(former::DOUBLE, 'NaN'::DOUBLE)
    END AS new_wind_speed_kmh
FROM winners
WHERE old_temperature_c IS DISTINCT FROM new_temperature_c
    OR old_wind_speed_kmh IS DISTINCT FROM new_wind_speed_kmh
