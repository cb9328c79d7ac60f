SELECT
    days.location_name, valid_date, count(aqi) AS readings, max(aqi) AS aqi_max,
    max(aqi) FILTER (hour(local_time) IN (8, 9, 17, 18)) AS commute_aqi_max,
    days.answer AS weather_answer,
    days.answer AND coalesce(commute_aqi_max, 0) <= 100 AS answer
FROM $bike_verdicts AS days
LEFT JOIN $local_readings AS air
    ON air.location_name = days.location_name AND local_time::DATE = valid_date
GROUP BY days.location_name, valid_date, days.answer
