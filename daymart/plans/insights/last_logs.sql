FROM ride_log
QUALIFY row_number() OVER (PARTITION BY user_id, ride_date ORDER BY logged_at DESC) = 1
