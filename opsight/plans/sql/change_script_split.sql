WITH pieces AS (
    SELECT script_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(script, '(?s)(?:[^'';]|''(?:[^''\\]|\\.?)*''?)+;?') AS cut
        FROM change_scripts
    )
), trimmed AS (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(piece, '(?s)(?:[^'']|''(?:[^''\\]|\\.)*'')*')
                THEN 'open_quote'
            WHEN piece LIKE '%;' THEN 'complete'
            ELSE 'no_semicolon'
        END AS ending,
        trim(if(ending = 'complete', piece[:-2], piece), ' ' || chr(9) || chr(10) || chr(13))
            AS statement
    FROM pieces
)
SELECT script_id, (row_number() OVER (PARTITION BY script_id ORDER BY place))::INT AS seq,
    statement, upper(regexp_extract(statement, '^[A-Za-z]*')) AS verb, ending
FROM trimmed
WHERE statement <> ''
