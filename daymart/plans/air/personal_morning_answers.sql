WITH people AS (
    SELECT user_id, location_name, max_bike_aqi, today AS valid_date, gate_open
    FROM user_profiles
    LEFT JOIN $local_todays USING (location_name)
    LEFT JOIN $quality_gate USING (location_name)
),
served AS (
    SELECT *, coalesce(commute_aqi_max > coalesce(max_bike_aqi, 100), false) AS bad_air
    FROM people
    JOIN $personal_verdicts USING (user_id, location_name, valid_date)
    JOIN $bike_verdicts_with_air USING (location_name, valid_date)
    WHERE gate_open
)
SELECT
    user_id, people.location_name, people.valid_date AS local_date,
    CASE people.gate_open WHEN true THEN 'ok' WHEN false THEN 'refused' ELSE 'unlisted' END
        AS status,
    bike_answer AND NOT bad_air AS bike_answer,
    CASE
        WHEN NOT bad_air THEN bike_reasons
        WHEN served.bike_answer THEN 'air quality index ' || commute_aqi_max
        ELSE bike_reasons || '; air quality index ' || commute_aqi_max
    END AS bike_reasons,
    run_answer, run_reasons
FROM people
LEFT JOIN served USING (user_id)
