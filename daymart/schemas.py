"""Explicit table schemas and keys. No reader in the library uses schema inference.

All timestamps are timezone-naive UTC, except ``valid_at``, which is in the location's local time.
"""

HOURLY_SCHEMA = """
    location_name string, valid_at timestamp_ntz,
    temperature_c double, precipitation_prob int, wind_speed_kmh double,
    ingested_at timestamp_ntz, source_run_id string
"""
HOUR_KEY = ("location_name", "valid_at")
MEASURE_COLUMNS = ("temperature_c", "precipitation_prob", "wind_speed_kmh")
# Sort key for versions of an hourly row; the highest value is the latest version.
VERSION_ORDER = ("ingested_at", "source_run_id")
HOURLY_COLUMNS = (*HOUR_KEY, *MEASURE_COLUMNS, *VERSION_ORDER)

DAILY_CONDITIONS_SCHEMA = """
    location_name string, valid_date date, hours_observed bigint,
    temp_min_c double, temp_max_c double, temp_avg_c double, precip_prob_max int,
    wind_avg_kmh double, wind_max_kmh double,
    daylight_temp_avg_c double, daylight_precip_prob_max int,
    commute_precip_prob_max int, commute_wind_max_kmh double, last_ingested_at timestamp_ntz
"""
DAY_KEY = ("location_name", "valid_date")

PAYLOADS_SCHEMA = """
    run_id string, source string, location_name string, ingested_at timestamp_ntz,
    http_status int, body string
"""

RUN_EVENTS_SCHEMA = """
    run_id string, source string, event_at timestamp_ntz, status string,
    rows_written int, message string
"""

AIR_READINGS_SCHEMA = """
    station_id bigint, pollutant string, measured_at timestamp_ntz,
    location_name string, aqi int, ingested_at timestamp_ntz
"""
READING_KEY = ("station_id", "pollutant", "measured_at")

INPUT_SCHEMAS = {
    "locations": """
        location_name string, latitude double, longitude double, timezone string, price_zone string
    """,
    "source_registry": "source string, kind string, warn_after_hours int, error_after_hours int",
    "forecast_payloads": PAYLOADS_SCHEMA,
    "raw_weather_hourly": HOURLY_SCHEMA,
    "forecast_versions": HOURLY_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "user_profiles": """
        user_id bigint, location_name string, max_bike_aqi int, max_bike_wind_kmh double,
        max_bike_precip_prob int, min_run_temp_c double, max_run_temp_c double,
        cheap_power_percentile int
    """,
    "air_quality_readings": AIR_READINGS_SCHEMA,
    "power_prices": """
        price_zone string, starts_at timestamp_ntz, price_per_mwh decimal(9,2),
        published_at timestamp_ntz
    """,
    "calendar_entries": """
        entry_id bigint, user_id bigint, title string, starts_at timestamp_ntz, all_day boolean,
        status string, travel_minutes int, updated_at timestamp_ntz
    """,
    "transit_updates": """
        update_id bigint, location_name string, route_name string, trip_id bigint,
        feed_at timestamp_ntz, received_at timestamp_ntz,
        stop_updates array<struct<stop_sequence: int, stop_code: string, delay_seconds: int>>
    """,
    "transit_timetable": """
        trip_id bigint, stop_sequence int, location_name string, route_name string,
        station_id bigint, scheduled_at timestamp_ntz
    """,
    "home_stations": "user_id bigint, station_id bigint, walk_minutes int",
    "appointment_stations": "entry_id bigint, station_id bigint, walk_minutes int",
    "calendar_exports": "export_id bigint, user_id bigint, exported_at timestamp_ntz, body string",
    "ride_log": """
        user_id bigint, ride_date date, biked boolean, regretted boolean, logged_at timestamp_ntz
    """,
}
