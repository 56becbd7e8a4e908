WITH counted AS (
    SELECT instance_id, 'shop' AS schema_name, 'bookings' AS table_name, count(*) AS counted_rows
    FROM bookings
    GROUP BY instance_id
)
SELECT
    instance_id,
    row_number() OVER (
        PARTITION BY instance_id
        ORDER BY data_length + index_length DESC NULLS LAST, schema_name, table_name
    )::INTEGER AS rank_no,
    schema_name, table_name,
    data_length + index_length AS total_bytes,
    (((total_bytes::HUGEINT * 100 + 536870912) // 1073741824)::BIGINT * 0.01)::DECIMAL(14, 2)
        AS size_gib,
    counted_rows
FROM catalog_tables
LEFT JOIN counted USING (instance_id, schema_name, table_name)
QUALIFY rank_no <= 10
