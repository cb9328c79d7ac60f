SELECT
    location_name, pollutant, date_trunc('hour', measured_at) AS hour_start,
    count(*) AS readings, count(DISTINCT station_id) AS stations,
    avg(aqi) AS aqi_avg, max(aqi) AS aqi_max, max(aqi) > 100 AS over_bike_limit
FROM $ingest_air_quality
GROUP BY ALL
