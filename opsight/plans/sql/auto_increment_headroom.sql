SELECT instance_id, schema_name, table_name, column_name,
    k.type_limit::DECIMAL(20, 0) AS type_limit,
    greatest(auto_increment - 1, 0) AS last_value,
    ((last_value::HUGEINT * 10000 // k.type_limit)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2)
        AS percent_used,
    greatest(k.type_limit - last_value, 0)::DECIMAL(20, 0) AS ids_left
FROM {{integer_key_columns}} k
WHERE is_auto AND auto_increment IS NOT NULL
