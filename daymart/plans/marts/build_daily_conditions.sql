-- Every hour is listed once for each part of the day that it belongs to.
WITH hours_by_part AS (
    SELECT *, unnest([
        'day',
        CASE WHEN valid_hour BETWEEN 7 AND 20 THEN 'daylight' END,
        CASE WHEN valid_hour IN (8, 9, 17, 18) THEN 'commute' END
    ]) AS part
    FROM $stage_hourly
),
parts AS (
    SELECT
        location_name, valid_date, part,
        count(*) AS hours,
        round(min(temperature_c)::DECIMAL(30, 9), 1)::DOUBLE AS temp_min,
        round(max(temperature_c)::DECIMAL(30, 9), 1)::DOUBLE AS temp_max,
        round(avg(temperature_c)::DECIMAL(30, 9), 1)::DOUBLE AS temp_avg,
        max(precipitation_prob) AS rain_max,
        round(avg(wind_speed_kmh)::DECIMAL(30, 9), 1)::DOUBLE AS wind_avg,
        round(max(wind_speed_kmh)::DECIMAL(30, 9), 1)::DOUBLE AS wind_max,
        max(ingested_at) AS ingested_at
    FROM hours_by_part
    GROUP BY ALL
)
SELECT
    location_name, valid_date, whole.hours AS hours_observed,
    whole.temp_min AS temp_min_c, whole.temp_max AS temp_max_c, whole.temp_avg AS temp_avg_c,
    whole.rain_max AS precip_prob_max,
    whole.wind_avg AS wind_avg_kmh, whole.wind_max AS wind_max_kmh,
    daylight.temp_avg AS daylight_temp_avg_c, daylight.rain_max AS daylight_precip_prob_max,
    commute.rain_max AS commute_precip_prob_max, commute.wind_max AS commute_wind_max_kmh,
    whole.ingested_at AS last_ingested_at
FROM (FROM parts WHERE part = 'day') AS whole
LEFT JOIN (FROM parts WHERE part = 'daylight') AS daylight USING (location_name, valid_date)
LEFT JOIN (FROM parts WHERE part = 'commute') AS commute USING (location_name, valid_date)
