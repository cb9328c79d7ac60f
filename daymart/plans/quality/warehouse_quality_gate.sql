WITH report AS (SELECT 'all' AS scope, * FROM $warehouse_quality_report)
SELECT * EXCLUDE (scope) FROM $gate_summary
