WITH history AS (
    SELECT DISTINCT
        listed_on AS day, instance_id, split_part(path, '/', 2) AS schema_name,
        left(split_part(path, '/', 3), -4) AS table_name, size_bytes >> 20 AS size_mib
    FROM file_listings
    WHERE regexp_full_match(path, 'data/[^/]+/[^/]+\.ibd') AND size_bytes IS NOT NULL
        AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql')
        AND path <> 'data/growth/growth.ibd'
),
compared AS (
    SELECT
        report_mode, instance_id, schema_name, table_name, today.size_mib AS today_mib, other.day,
        today.size_mib - other.size_mib AS delta,
        CASE report_mode
            WHEN 'size' THEN other.size_mib
            WHEN 'delta' THEN delta
            ELSE delta * 1000 // nullif(today.size_mib, 0) * 0.1
        END::DECIMAL(20, 1) AS figure
    FROM history AS today
    JOIN history AS other USING (instance_id, schema_name, table_name),
        unnest(['size', 'delta', 'percent']) AS modes (report_mode)
    WHERE today.day = DATE '2024-07-10'
),
reported AS (
    SELECT
        report_mode, instance_id, schema_name, table_name, today_mib,
        max(figure) FILTER (day = DATE '2024-07-09') AS day_1,
        max(figure) FILTER (day = DATE '2024-07-03') AS week_1,
        max(figure) FILTER (day = DATE '2024-06-26') AS week_2,
        max(figure) FILTER (day = DATE '2024-06-10') AS month_1,
        max(figure) FILTER (day = DATE '2024-05-10') AS month_2
    FROM compared
    GROUP BY ALL
)
SELECT
    report_mode,
    row_number() OVER (
        PARTITION BY report_mode
        ORDER BY day_1 DESC NULLS LAST, instance_id, schema_name, table_name
    )::INTEGER AS rank_no,
    * EXCLUDE (report_mode)
FROM reported
QUALIFY rank_no <= 20
