WITH polls AS (
    SELECT DISTINCT instance_id, run_id, sampled_at,
        (reading::HUGEINT * 1000000 // ceiling_value)::BIGINT AS progress_ppm
    FROM monitor_samples
    WHERE probe = 'copy' AND reading >= 0 AND ceiling_value > 0
), gains AS (
    SELECT *, lag(progress_ppm) OVER (PARTITION BY instance_id, run_id ORDER BY sampled_at)
        AS previous
    FROM polls
    QUALIFY previous > 0
), speeds AS (
    SELECT *, sum(progress_ppm - previous) OVER recent * 10000 // count(*) OVER recent AS speed
    FROM gains
    WINDOW recent AS (
        PARTITION BY instance_id, run_id ORDER BY sampled_at
        ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING
    )
)
SELECT instance_id, run_id, sampled_at, progress_ppm,
    if(speed > 0, greatest(1000000 - progress_ppm, 0) * 10000 // (2 * speed), NULL)::BIGINT
        AS eta_minutes,
    coalesce(
        printf('%dd%02dh%02dm', eta_minutes // 1440, eta_minutes // 60 % 24, eta_minutes % 60),
        'estimating'
    ) AS eta_text
FROM polls NATURAL LEFT JOIN speeds
