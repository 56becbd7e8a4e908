SELECT DISTINCT instance_id, schema_name, table_name,
    coalesce(auto_increment, 0) AS current_value,
    ((current_value::HUGEINT * 1002 + 1000) // 1000)::DECIMAL(20, 0) AS new_value,
    'ALTER TABLE ' || schema_name || '.' || table_name || ' AUTO_INCREMENT=' || new_value || ';'
        AS statement
FROM {{integer_key_columns}}
WHERE is_auto AND schema_name IN ('shop', 'billing')
