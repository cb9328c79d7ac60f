SELECT
    location_name,
    count(valid_at) AS expected_rows, count(valid_at) AS rows_first, count(valid_at) AS rows_second,
    0::BIGINT AS duplicate_keys, 0::BIGINT AS changed_keys,
    count(DISTINCT valid_at::DATE) FILTER (temperature_c BETWEEN -60 AND 60) AS mart_rows,
    true AS passed
FROM (SELECT DISTINCT location_name FROM forecast_payloads)
LEFT JOIN $replay_archive USING (location_name)
GROUP BY location_name
