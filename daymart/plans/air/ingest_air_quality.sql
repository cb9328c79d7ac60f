SELECT station_id, pollutant, measured_at, location_name, aqi, ingested_at
FROM air_quality_readings
WHERE aqi BETWEEN 0 AND 500
QUALIFY row_number() OVER (
    PARTITION BY station_id, pollutant, measured_at ORDER BY ingested_at DESC
) = 1
