WITH history AS (
    SELECT DISTINCT
        listed_on AS day, instance_id, split_part(path, '/', 2) AS schema_name,
        left(split_part(path, '/', 3), -4) AS table_name, size_bytes >> 20 AS size_mib
    FROM file_listings
    WHERE regexp_full_match(path, 'data/[^/]+/[^/]+\.ibd') AND size_bytes IS NOT NULL
        AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql')
        AND path <> 'data/growth/growth.ibd'
),
fitted AS (
    SELECT
        instance_id, schema_name, table_name, count(*) AS samples,
        regr_slope(size_mib, day - DATE '2024-08-09') AS slope,
        regr_intercept(size_mib, day - DATE '2024-08-09') AS projected
    FROM history
    WHERE day <= DATE '2024-07-10'
    GROUP BY instance_id, schema_name, table_name
    HAVING samples >= 7 AND max(day) = DATE '2024-07-10'
)
SELECT
    instance_id, schema_name, table_name, samples,
    CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS mib_per_day,
    CASE WHEN projected < 1e-6 THEN 0 ELSE projected END AS forecast_mib
FROM fitted
