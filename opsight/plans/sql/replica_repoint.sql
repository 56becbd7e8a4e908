WITH commits AS (
    FROM {{binlog_line_fields}} WHERE xid IS NOT NULL
), files AS (
    SELECT instance_id, log_number, file_name, arg_min(xid, line_no) AS first_xid
    FROM commits GROUP BY ALL
), replicas AS (
    SELECT r.instance_id, cluster_id, source_id, arg_min(xid, line_no) AS xid
    FROM {{latest_replica_samples}} r
    LEFT JOIN commits c
        ON c.instance_id = source_id AND file_name = sql_log.file AND end_log_pos = sql_log.pos
    GROUP BY ALL
), chosen AS (
    SELECT r.instance_id, n.instance_id AS candidate_id, xid,
        last(file_name ORDER BY log_number NULLS FIRST, file_name) AS chosen_file
    FROM replicas r
    JOIN (FROM instances SEMI JOIN binlog_lines USING (instance_id)) n USING (cluster_id)
    LEFT JOIN files f ON f.instance_id = n.instance_id AND first_xid <= xid
    WHERE n.instance_id NOT IN (r.instance_id, r.source_id)
    GROUP BY ALL
)
SELECT s.instance_id, candidate_id, s.xid, file_name AS new_file, end_log_pos AS new_pos,
    CASE WHEN s.xid IS NULL THEN 'no_xid' WHEN file_name IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome
FROM chosen s
LEFT JOIN commits c ON c.instance_id = candidate_id AND file_name = chosen_file AND c.xid = s.xid
QUALIFY row_number() OVER (PARTITION BY s.instance_id, candidate_id ORDER BY line_no) = 1
