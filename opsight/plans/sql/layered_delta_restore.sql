SELECT
    instance_id, booking_id, customer_id, venue_id, status, amount, note, created_at,
    CASE WHEN step = 0 THEN 'full' WHEN reached_at < '2024-07-10' THEN 'daily' ELSE 'hourly' END
        AS layer,
    date_trunc(if(layer = 'daily', 'day', 'hour'), reached_at) AS layer_start
FROM {{booking_versions}}
QUALIFY stored AND step = max(step) OVER (PARTITION BY instance_id, booking_id)
