WITH entries AS (
    SELECT
        run_id, location_name, document,
        unnest(json_extract_string(document, '$.daily.time[*]')) AS entry,
        generate_subscripts(json_extract(document, '$.daily.time[*]'), 1) AS position
    FROM $judged_runs
    WHERE sound
),
reported AS (
    SELECT *, json_extract(document, format('$.daily.{}[{}]', measure, position - 1)) AS figure
    FROM (
        SELECT *, try_cast(entry AS DATE) AS valid_date
        FROM entries
        WHERE regexp_full_match(entry, '\d{4}-\d\d-\d\d') AND valid_date IS NOT NULL
        QUALIFY position = min(position) OVER (PARTITION BY run_id, entry)
    ), unnest([
        'temperature_2m_max', 'temperature_2m_min',
        'precipitation_probability_max', 'wind_speed_10m_max'
    ]) AS measures (measure)
),
from_hours AS (
    UNPIVOT (
        SELECT
            source_run_id AS run_id, valid_at::DATE AS valid_date,
            max(temperature_c) AS temperature_2m_max, min(temperature_c) AS temperature_2m_min,
            max(precipitation_prob) AS precipitation_probability_max,
            max(wind_speed_kmh) AS wind_speed_10m_max
        FROM $flatten_payloads
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (run_id, valid_date)) INTO NAME measure VALUE computed
)
SELECT
    run_id, valid_date, measure, location_name,
    CASE WHEN json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif(figure::DOUBLE, 'NaN'::DOUBLE) END AS reported,
    computed
FROM reported AS days
LEFT JOIN from_hours USING (run_id, valid_date, measure)
WHERE reported IS DISTINCT FROM computed
