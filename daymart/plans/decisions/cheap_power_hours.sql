-- An hour is cheap if fewer than k hours of its day cost less.
WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, local_date) AS priced_hours,
        rank() OVER (PARTITION BY user_id, local_date ORDER BY price_per_mwh) AS price_rank
    FROM user_profiles
    JOIN $local_prices USING (location_name)
)
SELECT
    user_id, local_date, priced_hours, max(price_per_mwh) AS price_limit, count(*) AS cheap_hours,
    string_agg(strftime(local_start, '%H:%M'), ',' ORDER BY starts_at) AS cheap_starts
FROM ranked
WHERE price_rank <= greatest(1, ceil(coalesce(cheap_power_percentile, 30) * priced_hours / 100))
GROUP BY ALL
