-- One row per run; document is its body if that was delivered and is a JSON object.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
    CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
END AS document
FROM (SELECT DISTINCT * FROM forecast_payloads)
