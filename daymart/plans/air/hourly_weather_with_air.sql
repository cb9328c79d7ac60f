WITH staged AS $stage_hourly,
chosen AS (
    SELECT hours.*, station_id, measured_at, aqi
    FROM (SELECT DISTINCT location_name, valid_at FROM staged) AS hours
    JOIN $local_readings AS air
        ON air.location_name = hours.location_name
        AND local_time BETWEEN valid_at - INTERVAL 3 HOUR AND valid_at
    WHERE pollutant = 'pm25'
    QUALIFY row_number() OVER (
        PARTITION BY hours.location_name, valid_at ORDER BY measured_at DESC, aqi DESC, station_id
    ) = 1
)
SELECT location_name, valid_at, temperature_c, wind_speed_kmh, station_id, measured_at, aqi
FROM staged
LEFT JOIN chosen USING (location_name, valid_at)
