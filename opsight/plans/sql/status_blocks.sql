-- The lines of each active transaction block.
WITH lines AS (
    SELECT instance_id, sampled_at, line_no, line,
        regexp_matches(line, '^---TRANSACTION [^,]+, ') AS starts
    FROM (
        SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT DISTINCT *, string_split(body, chr(10)) AS parts FROM status_dumps)
    )
), owned AS (
    SELECT *, (count(*) FILTER (starts) OVER dump)::INT AS block_no
    FROM lines
    WINDOW dump AS (PARTITION BY instance_id, sampled_at ORDER BY line_no)
    QUALIFY arg_max(starts, line_no)
        FILTER (starts OR line IN (repeat('-', 8), repeat('-', 28))) OVER dump
), blocks AS (
    SELECT instance_id, sampled_at, block_no, list(line ORDER BY line_no) AS lines
    FROM owned GROUP BY ALL
)
SELECT *,
    regexp_extract(lines[1], '^---TRANSACTION ([^,]+)', 1) AS trx_id,
    TRY_CAST(regexp_extract(lines[1], '^[^,]+, ACTIVE (?:\(PREPARED\) )?(\d+) sec', 1) AS BIGINT)
        AS runtime_secs
FROM blocks
WHERE runtime_secs IS NOT NULL
