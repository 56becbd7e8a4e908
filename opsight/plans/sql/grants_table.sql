WITH pieces AS (
    SELECT *, regexp_extract_all(rights || ',', '((?:\([^()]*\)|[^,])*),', 1) AS listed
    FROM {{grant_lines}}
    WHERE NOT (rights = 'ALL PRIVILEGES' AND schema_name = '*' AND table_name = '*')
)
SELECT instance_id, file_name, line_no, place::INT AS privilege_no, user_name, host, schema_name,
    table_name, trim(split_part(piece, '(', 1)) AS privilege,
    [
        trim(name)
        FOR name IN regexp_extract(piece, '\(([^)]*)', 1).replace('`', '').string_split(',')
        IF trim(name) <> ''
    ] AS column_names,
    contains(line, ' WITH GRANT OPTION') AS grant_option
FROM (SELECT *, unnest(listed) AS piece, generate_subscripts(listed, 1) AS place FROM pieces)
