WITH judged AS (
    SELECT script_id, seq, ending, dry_run, commit_interval AS n,
        if(n > 0, (seq - 1) // n + 1, 1)::INT AS batch_no,
        ending = 'complete'
            AND [r.errors > 0 OR r.warnings > 0 FOR r IN replies IF r.seq = seq][1] IS TRUE
                AS faulty
    FROM {{change_script_split}} JOIN change_scripts USING (script_id)
)
SELECT script_id, seq, batch_no, faulty, NOT dry_run AND (
    NOT bool_or(faulty OR ending = 'open_quote') OVER (PARTITION BY script_id)
    OR (
        count(*) FILTER (ending = 'complete') OVER (PARTITION BY script_id, batch_no) = n
        AND NOT bool_or(faulty) OVER (PARTITION BY script_id ORDER BY batch_no)
    ) IS TRUE
) AS "committed"
FROM judged
QUALIFY ending = 'complete'
