WITH report AS (SELECT * RENAME (location_name AS scope) FROM $quality_report)
SELECT * RENAME (scope AS location_name) FROM $gate_summary
