-- Each run of a place stands in as a place of its own, so that the mart is built per run.
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY location_name, source_run_id) AS stand_in
    FROM (SELECT DISTINCT location_name, source_run_id FROM forecast_versions)
),
raw_weather_hourly AS (
    SELECT DISTINCT forecast_versions.* REPLACE (stand_in AS location_name)
    FROM forecast_versions
    JOIN runs USING (location_name, source_run_id)
),
sequences AS (
    SELECT
        runs.location_name, valid_date,
        list(bike_answer ORDER BY last_ingested_at, source_run_id) AS bike,
        list(run_answer ORDER BY last_ingested_at, source_run_id) AS run
    FROM $default_verdicts AS days
    JOIN runs ON stand_in = days.location_name
    WHERE hours_observed >= 20
    GROUP BY ALL
)
SELECT
    location_name, valid_date, len(bike) AS outlooks,
    len([n FOR n IN range(1, len(bike)) IF bike[n] <> bike[n + 1]]) AS bike_flips,
    len([n FOR n IN range(1, len(run)) IF run[n] <> run[n + 1]]) AS run_flips,
    bike[1] AS first_bike_answer, bike[-1] AS last_bike_answer,
    run[1] AS first_run_answer, run[-1] AS last_run_answer
FROM sequences
