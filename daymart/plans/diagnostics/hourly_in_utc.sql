-- The offsets of the day before and the day after give the only instants that can match.
WITH hours AS (
    SELECT DISTINCT location_name, valid_at, timezone AS zone
    FROM raw_weather_hourly
    LEFT JOIN locations USING (location_name)
),
matches AS (
    SELECT location_name, valid_at, list_distinct([
        guess
        FOR guess IN [
            valid_at - (timezone(zone, timezone('UTC', probe)) - probe)
            FOR probe IN [valid_at - INTERVAL 1 DAY, valid_at + INTERVAL 1 DAY]
        ]
        IF timezone(zone, timezone('UTC', guess)) = valid_at
    ]) AS instants, zone
    FROM hours
)
SELECT
    location_name, valid_at, list_min(instants) AS valid_at_utc,
    if(zone IS NULL, 'no_zone', ['skipped', 'normal', 'repeated'][len(instants) + 1]) AS clock_case
FROM matches
