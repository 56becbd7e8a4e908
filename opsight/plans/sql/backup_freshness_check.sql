WITH expected AS (SELECT instance_id, unnest([0, 1, 2]) AS level FROM instances)
SELECT
    instance_id,
    ['full', 'incr', 'dump'][level + 1] AS backup_kind,
    (max(end_time) FILTER (backup_history.status = 0))::DATE AS last_success,
    CASE last_success
        WHEN DATE '2024-07-10' THEN 'TODAY'
        WHEN DATE '2024-07-09' THEN 'YESTERDAY'
        ELSE coalesce(last_success::VARCHAR, 'NEVER')
    END AS "label",
    CASE WHEN "label" = 'TODAY' OR "label" = 'YESTERDAY' AND level = 0 THEN 'OK' ELSE 'ERROR' END
        AS status
FROM expected
LEFT JOIN backup_history USING (instance_id, level)
GROUP BY instance_id, level
