SELECT location_name, valid_date, run_answer AS answer, run_reasons AS reasons
FROM $default_verdicts
