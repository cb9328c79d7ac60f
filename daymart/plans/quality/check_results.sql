-- The five checks on each row of a table `figures`.
SELECT
    scope, check_name, observed, passed, check_name <> 'day_completeness' AS blocking,
    CASE WHEN passed THEN 'PASS' WHEN blocking THEN 'FAIL' ELSE 'WARN' END AS status, detail
FROM figures, LATERAL (VALUES
    ('freshness', age, coalesce(age < 24, false), coalesce(
        'last ingest ' || round(age::DECIMAL(30, 12), 1) || 'h ago (limit 24h)', 'no data at all'
    )),
    ('today_present', todays, todays > 0, todays || ' row(s) for ' || today),
    ('day_completeness', coalesce(len(partial), 0), partial IS NULL, coalesce(
        len(partial) || ' partial day(s): ' || array_to_string(partial[1:3], ', '),
        'all days complete'
    )),
    ('value_ranges', bad, bad = 0, bad || ' out-of-range row(s)'),
    ('grain_unique', repeated, repeated = 0, repeated || ' duplicate key(s)')
) AS results (check_name, observed, passed, detail)
