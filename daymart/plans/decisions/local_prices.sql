-- Every priced hour of every location, with its start on that location's wall clock.
SELECT
    location_name, starts_at, price_per_mwh,
    timezone(timezone, timezone('UTC', starts_at)) AS local_start, local_start::DATE AS local_date
FROM (
    FROM power_prices
    QUALIFY row_number() OVER (PARTITION BY price_zone, starts_at ORDER BY published_at DESC) = 1
)
JOIN locations USING (price_zone)
WHERE price_per_mwh IS NOT NULL
