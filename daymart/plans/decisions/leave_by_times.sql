WITH firsts AS (
    SELECT
        *,
        timezone(timezone, timezone('UTC', starts_at)) AS starts_at_local,
        starts_at_local::DATE AS valid_date,
        starts_at - to_minutes(if(travel_minutes >= 0, travel_minutes, 40)) AS leave_at
    FROM (
        FROM calendar_entries
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY updated_at DESC) = 1
    )
    JOIN user_profiles USING (user_id)
    JOIN locations USING (location_name)
    WHERE NOT all_day AND status IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_date ORDER BY starts_at, entry_id) = 1
)
SELECT
    user_id, valid_date AS local_date, entry_id, title, starts_at_local,
    timezone(timezone, timezone('UTC', leave_at)) AS leave_by_local, answer AS bike_answer
FROM firsts
LEFT JOIN $bike_verdicts USING (location_name, valid_date)
