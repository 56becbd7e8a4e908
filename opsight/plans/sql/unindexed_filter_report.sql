WITH judged AS (
    SELECT u.instance_id, u.schema_name, u.table_name, column_name, tested, table_rows,
        if(count(index_name) = 0, 'no_index', 'low_selectivity') AS reason
    FROM {{column_usage}} u
    JOIN catalog_tables USING (instance_id, schema_name, table_name)
    LEFT JOIN (SELECT *, lower(column_names[1]) AS column_name FROM {{catalog_indexes}})
        USING (instance_id, schema_name, table_name, column_name)
    WHERE known AND tested > 0 AND table_rows >= 10000
    GROUP BY ALL
    HAVING bool_or(
        index_name = 'PRIMARY' OR 200 * cardinalities[1]::HUGEINT >= 9 * table_rows::HUGEINT
    ) IS NOT TRUE
)
SELECT *, (row_number() OVER (
    PARTITION BY instance_id
    ORDER BY tested::HUGEINT * table_rows DESC, schema_name, table_name, column_name
))::INT AS rank_no
FROM judged
