SELECT *, timezone(timezone, TIMESTAMPTZ '2025-10-28 06:30:00+00')::DATE AS today
FROM locations
