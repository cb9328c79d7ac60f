WITH prices AS $local_prices
SELECT
    one.location_name, one.local_date,
    one.starts_at AS starts_at_utc, one.local_start AS starts_at_local,
    ((one.price_per_mwh + two.price_per_mwh) * 0.5)::DECIMAL(12, 3) AS avg_price
FROM prices AS one
JOIN prices AS two
    ON two.location_name = one.location_name AND two.local_date = one.local_date
    AND two.starts_at = one.starts_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY one.location_name, one.local_date ORDER BY avg_price, one.starts_at
) = 1
