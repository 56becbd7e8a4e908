WITH findings (instance_id, place, problem) AS (
    SELECT instance_id, 1, 'backup' FROM {{backup_freshness_check}}
    WHERE backup_kind = 'full' AND status = 'ERROR'
        AND instance_id IN (SELECT instance_id FROM backup_history WHERE level = 0)
    UNION
    SELECT instance_id, 2, 'replication' FROM {{heartbeat_staleness}} WHERE stale
    UNION
    SELECT instance_id, 3, 'connections' FROM {{connection_limit_check}}
    GROUP BY instance_id HAVING arg_max(status, sampled_at) IN ('WARNING', 'CRITICAL')
    UNION
    SELECT instance_id, 4, 'partitions' FROM {{partition_coverage_check}} WHERE status = 'CRITICAL'
    UNION
    SELECT instance_id, 5, 'key_range' FROM {{integer_key_headroom}} WHERE percent_used >= 80
)
SELECT instance_id, cluster_id,
    coalesce(list(problem ORDER BY place) FILTER (place > 0), []) AS problems,
    count(max(place)) OVER (PARTITION BY cluster_id) AS troubled_in_cluster
FROM instances LEFT JOIN findings USING (instance_id)
GROUP BY instance_id, cluster_id
