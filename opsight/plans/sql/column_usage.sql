WITH bare AS (
    SELECT instance_id, schema_name AS current_schema_name,
        argument.regexp_replace('(?s)''([^''\\]|\\.?)*''?', '?', 'g')
            .regexp_replace('\b`+\b', ' ', 'g').replace('`', '') AS text
    FROM {{general_log_records}}
    WHERE command = 'Query' AND regexp_matches(argument, '(?i)^(select|delete|update)\b')
), parts AS (
    SELECT instance_id,
        regexp_extract(text, '(?is)(?:^update|\bfrom)\b(.*)', 1)
            .regexp_extract('^[ \t\r\n]+(\w+(\.\w*)?)', 1).string_split('.') AS path,
        coalesce(path[-2], current_schema_name) AS schema_name,
        path[-1] AS table_name,
        [
            lower(word)
            FOR word IN regexp_extract(text, '(?is)\bwhere\b(.*)', 1)
                .regexp_extract_all('@?\w+[.(]?')
            IF regexp_full_match(word, '[A-Za-z_]\w*')
                AND NOT regexp_full_match(word, '(?i)is|not|null|like|and|or|between|in')
        ] AS tests,
        regexp_extract(text, '(?is)^update\b.*?\bset\b(.*?)(\bwhere\b|$)', 1)
            .lower().regexp_extract_all('(\w+)[ \t\r\n]*=', 1) AS assigns
    FROM bare
)
SELECT instance_id, schema_name, table_name, column_name,
    count(*) FILTER (list_contains(tests, column_name)) AS tested,
    count(*) FILTER (list_contains(assigns, column_name)) AS assigned,
    bool_or(list_contains([lower(c.name) FOR c IN column_list], column_name)) IS TRUE AS known
FROM (SELECT *, unnest(list_distinct(tests || assigns)) AS column_name FROM parts)
LEFT JOIN catalog_tables USING (instance_id, schema_name, table_name)
WHERE schema_name IS NOT NULL AND table_name <> ''
GROUP BY instance_id, schema_name, table_name, column_name
