SELECT DISTINCT instance_id, sampled_at,
    TRY_CAST(regexp_extract(body, '(?m)^(\d+) queries inside InnoDB', 1) AS BIGINT)
        AS queries_inside,
    TRY_CAST(regexp_extract(body, '(?m)^(\d+) read views open inside InnoDB', 1) AS BIGINT)
        AS read_views,
    TRY_CAST(regexp_extract(body, '(?m)^(\d+) transactions active inside InnoDB', 1) AS BIGINT)
        AS reported_active,
    TRY_CAST(regexp_extract(body, '(?m)^History list length *(\d*)', 1) AS BIGINT)
        AS history_length,
    len(heads)::INT AS blocks,
    len([head FOR head IN heads IF NOT contains(head, 'not started')])::INT AS started_blocks,
    regexp_matches(body, '(?m)^END OF INNODB MONITOR OUTPUT$') AS complete
FROM (
    SELECT *, regexp_extract_all(body, '(?m)^---TRANSACTION [^,\n]+, .*') AS heads
    FROM status_dumps
)
WHERE body <> ''
