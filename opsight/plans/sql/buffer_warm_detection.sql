WITH judged AS (
    SELECT instance_id, run_id, sampled_at, row_number() OVER series AS sample_no,
        sampled_at > min(sampled_at) OVER series + INTERVAL 600 SECOND AS too_late,
        lag(reading) OVER series AS previous,
        if(sample_no > 37 AND previous > 0, reading <= previous, NULL) AS quiet
    FROM (SELECT DISTINCT * FROM monitor_samples WHERE probe = 'slow_queries')
    WHERE reading IS NOT NULL
    WINDOW series AS (PARTITION BY instance_id, run_id ORDER BY sampled_at)
), attempts AS (
    SELECT *, count(*) FILTER (NOT quiet) OVER (PARTITION BY instance_id, run_id ORDER BY sample_no)
        AS resets
    FROM judged
), streaks AS (
    SELECT *,
        count(*) FILTER (quiet) OVER (PARTITION BY instance_id, run_id, resets ORDER BY sample_no)
            AS streak,
        CASE WHEN too_late THEN 'timeout' WHEN streak = 3 THEN 'warm' ELSE 'unfinished' END
            AS outcome
    FROM attempts
)
SELECT instance_id, run_id, outcome, sample_no, sampled_at AS ended_at
FROM streaks
QUALIFY 1 = row_number() OVER (
    PARTITION BY instance_id, run_id
    ORDER BY if(outcome = 'unfinished', NULL, sample_no) NULLS LAST, sample_no DESC
)
