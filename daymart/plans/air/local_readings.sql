SELECT readings.*, timezone(timezone, timezone('UTC', measured_at)) AS local_time
FROM $ingest_air_quality AS readings
JOIN locations USING (location_name)
