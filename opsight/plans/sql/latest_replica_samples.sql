SELECT instance_id, cluster_id, source_id, sql_log
FROM instances JOIN monitor_samples USING (instance_id)
WHERE probe = 'replica' AND source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY sampled_at DESC) = 1
