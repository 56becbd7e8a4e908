WITH maxima AS (
    SELECT instance_id,
        unnest(['booking_id', 'customer_id', 'venue_id']) AS column_name,
        unnest([max(booking_id), max(customer_id), max(venue_id)]) AS highest
    FROM bookings
    GROUP BY instance_id
)
SELECT instance_id, column_name, data_type, is_unsigned, is_auto,
    k.type_limit::DECIMAL(20, 0) AS type_limit, checked,
    if(checked, coalesce(highest, 0), NULL) AS max_value,
    ((max_value::HUGEINT * 10000 // k.type_limit)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2)
        AS percent_used
FROM {{integer_key_columns}} k JOIN maxima USING (instance_id, column_name)
WHERE schema_name = 'shop' AND table_name = 'bookings'
