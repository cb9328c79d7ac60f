-- The gate of each scope in a table `report`.
SELECT
    scope,
    bool_and(status <> 'FAIL') AS gate_open,
    coalesce(string_agg(check_name, ', ' ORDER BY list_position(
        ['freshness', 'today_present', 'value_ranges', 'grain_unique'], check_name
    )) FILTER (status = 'FAIL'), 'none') AS failed_checks,
    count(*)::INTEGER AS checks_run,
    (count(*) FILTER (status = 'WARN'))::INTEGER AS warnings
FROM report
GROUP BY scope
