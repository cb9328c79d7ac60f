WITH forecast_versions AS $flatten_payloads
FROM $newest_versions
