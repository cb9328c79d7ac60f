SELECT location_name, valid_date, bike_answer AS answer, bike_reasons AS reasons
FROM $default_verdicts
