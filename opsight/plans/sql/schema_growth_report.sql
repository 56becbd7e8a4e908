WITH history AS (
    SELECT DISTINCT
        listed_on AS day, instance_id, split_part(path, '/', 2) AS schema_name,
        left(split_part(path, '/', 3), -4) AS table_name, size_bytes >> 20 AS size_mib
    FROM file_listings
    WHERE regexp_full_match(path, 'data/[^/]+/[^/]+\.ibd') AND size_bytes IS NOT NULL
        AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql')
        AND path <> 'data/growth/growth.ibd'
),
daily AS (
    SELECT schema_name, day, sum(size_mib)::BIGINT AS size_mib
    FROM history
    WHERE day BETWEEN DATE '2024-06-10' AND DATE '2024-07-10'
    GROUP BY schema_name, day
),
growth AS (
    SELECT
        schema_name, min(day) AS first_date, max(day) AS last_date,
        arg_min(size_mib, day) AS first_mib, arg_max(size_mib, day) AS last_mib,
        last_mib - first_mib AS growth_mib
    FROM daily
    GROUP BY schema_name
)
SELECT *, row_number() OVER (ORDER BY growth_mib DESC, schema_name)::INTEGER AS rank_no
FROM growth
