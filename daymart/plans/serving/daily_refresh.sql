WITH ingested AS (WITH forecast_versions AS $flatten_payloads FROM $upsert_hourly_forecasts)
FROM (
    WITH raw_weather_hourly AS (FROM ingested)
    SELECT
        places.location_name, today AS local_date, if(gate_open, 'ok', 'refused') AS status,
        failed_checks, bike_answer, bike_reasons, run_answer, run_reasons
    FROM $local_todays AS places
    JOIN $quality_gate USING (location_name)
    LEFT JOIN $default_verdicts AS days
        ON days.location_name = places.location_name AND valid_date = today AND gate_open
)
