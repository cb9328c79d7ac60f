-- Both verdicts on each row of a table `limited_days`, which holds mart facts and four limits.
WITH findings AS (
    SELECT
        *,
        coalesce(commute_precip_prob_max, 0) AS rain,
        coalesce(commute_wind_max_kmh, 0) AS wind,
        coalesce(printf('%.1f', daylight_temp_avg_c), 'None') || '°C' AS degrees,
        nullif(concat_ws(
            '; ',
            CASE WHEN rain > rain_limit THEN rain || '% rain at commute time' END,
            CASE WHEN wind > wind_limit THEN printf('gusts to %.1f km/h', wind) END
        ), '') AS against_biking,
        nullif(concat_ws(
            '; ',
            CASE WHEN daylight_temp_avg_c < cold_limit THEN 'only ' || degrees END,
            CASE WHEN daylight_temp_avg_c > heat_limit THEN degrees || ' is brutal' END
        ), '') AS against_running
    FROM limited_days
)
SELECT
    *,
    against_biking IS NULL AS bike_answer,
    coalesce(against_biking, printf('%d%% rain, wind %.1f km/h', rain, wind)) AS bike_reasons,
    against_running IS NULL AS run_answer,
    coalesce(against_running, degrees || ', ' || coalesce(daylight_precip_prob_max, 0) || '% rain')
        AS run_reasons
FROM findings
