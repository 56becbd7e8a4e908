WITH prefixes AS (
    SELECT instance_id, index_name, n::INT AS prefix_length, column_names[1:n] AS used
    FROM {{catalog_indexes}}, unnest(generate_series(1, len(column_names))) AS lengths(n)
    WHERE schema_name = 'shop' AND table_name = 'bookings' AND list_has_all(
        ['booking_id', 'customer_id', 'venue_id', 'status', 'amount', 'note', 'created_at'], used
    )
)
SELECT instance_id, index_name, prefix_length, count(*) AS row_count,
    count(DISTINCT (
        if('booking_id' IN used, booking_id, NULL), if('customer_id' IN used, customer_id, NULL),
        if('venue_id' IN used, venue_id, NULL), if('status' IN used, status, NULL),
        if('amount' IN used, amount, NULL), if('note' IN used, note, NULL),
        if('created_at' IN used, created_at, NULL)
    )) AS distinct_values,
    ((200 * distinct_values + row_count) // (2 * row_count))::INT AS selectivity,
    index_name = 'PRIMARY' OR selectivity >= 5 AS usable
FROM prefixes JOIN bookings USING (instance_id)
GROUP BY instance_id, index_name, prefix_length
