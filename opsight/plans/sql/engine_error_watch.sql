-- Empty lines are removed, and then an empty line stands for each ruler.
WITH dumps AS (
    SELECT DISTINCT instance_id, sampled_at, ltrim(body || chr(10), chr(10))
        .regexp_replace('\n+', chr(10), 'g')
        .regexp_replace('(?m)^(-{5}|={5}).*', '', 'g') AS text
    FROM status_dumps
), sections AS (
    SELECT *, regexp_extract(text, '(?m)^\n' || section_name || '\n\n((?:.+\n)+)', 1)
        .regexp_extract_all('.+') AS content
    FROM (
        SELECT *, unnest(['LATEST FOREIGN KEY ERROR', 'LATEST DETECTED DEADLOCK']) AS section_name
        FROM dumps
    )
)
SELECT instance_id, section_name, sampled_at,
    coalesce(array_to_string(regexp_extract_all(content[1], '[^ \t\r]+')[:2], ' '), '')
        AS error_stamp,
    coalesce(array_to_string(content[2:], chr(10)), '') AS details
FROM sections
WHERE len(content) > 0
QUALIFY error_stamp IS DISTINCT FROM lag(error_stamp) OVER (
    PARTITION BY instance_id, section_name ORDER BY sampled_at
)
