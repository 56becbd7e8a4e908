WITH RECURSIVE blocks AS {{status_blocks}}, locks AS (
    SELECT instance_id, sampled_at, block_no, trx_id, place, line LIKE '% waiting' AS awaited,
        regexp_extract(line, '^RECORD LOCKS space id \d+ page no \d+') AS page
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM blocks)
    WHERE page <> ''
), waits AS (
    SELECT instance_id, sampled_at, w.block_no, w.trx_id,
        min(h.block_no) FILTER (h.block_no <> w.block_no AND NOT h.awaited) AS blocker_block
    FROM (
        SELECT instance_id, sampled_at, block_no, trx_id, arg_min(page, place) AS page
        FROM locks WHERE awaited GROUP BY ALL
    ) w JOIN locks h USING (instance_id, sampled_at, page)
    GROUP BY instance_id, sampled_at, w.block_no, w.trx_id
), walks AS (
    SELECT *, [block_no] AS seen, blocker_block AS next_block FROM waits
    UNION ALL
    SELECT p.* REPLACE (list_append(seen, next_block) AS seen, w.blocker_block AS next_block)
    FROM walks p
    LEFT JOIN waits w
        ON w.instance_id = p.instance_id AND w.sampled_at = p.sampled_at AND w.block_no = next_block
    WHERE NOT list_contains(seen, next_block)
), ended AS (
    SELECT *,
        CASE WHEN blocker_block IS NULL THEN 'unknown' WHEN next_block IS NULL THEN 'blocked'
            ELSE 'cycle' END AS outcome,
        if(outcome = 'blocked', seen[-1], NULL) AS root_block
    FROM walks
    WHERE next_block IS NULL OR list_contains(seen, next_block)
)
SELECT e.* EXCLUDE (seen, next_block), r.trx_id AS root_trx_id,
    if(outcome = 'blocked', len(seen) - 1, NULL)::INT AS depth
FROM ended e
LEFT JOIN blocks r
    ON r.instance_id = e.instance_id AND r.sampled_at = e.sampled_at AND r.block_no = root_block
