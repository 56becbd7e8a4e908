SELECT instance_id, booking_id, customer_id, venue_id, status, amount, note, created_at
FROM {{booking_versions}}
WHERE step = 0 OR reached_at < '2024-07-10 06:00:00+00'
QUALIFY stored AND step = max(step) OVER (PARTITION BY instance_id, booking_id)
