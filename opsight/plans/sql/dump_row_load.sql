WITH patterns AS (
    SELECT DISTINCT *, '(?s:''(?:[^''\\]|\\.)*''|NULL|-?\d+(?:\.\d+)?)' AS literal,
        '\(' || literal || '(?:,' || literal || ')*\)' AS bracketed
    FROM tool_lines
    WHERE kind = 'dump' AND line LIKE 'INSERT INTO%'
), whole AS (
    SELECT *, regexp_extract_all(regexp_replace(line, '^[^`]*`[^`]*`', ''), bracketed) AS tuples
    FROM patterns
    WHERE regexp_full_match(
        line, 'INSERT INTO `[^`]+` VALUES ' || bracketed || '(?:,' || bracketed || ')*;'
    )
)
SELECT instance_id, file_name, line_no, place::INT AS tuple_no,
    split_part(line, '`', 2) AS table_name,
    [
        if(v[1] <> '''', nullif(v, 'NULL'), array_to_string([
            CASE c WHEN '\n' THEN chr(10) WHEN '\t' THEN chr(9) WHEN '\r' THEN chr(13)
            ELSE c[-1] END
            FOR c IN regexp_extract_all(v[2:-2], '(?s)\\?.')
        ] || [''], ''))
        FOR v IN regexp_extract_all(item, literal)
    ] AS field_values
FROM (SELECT *, unnest(tuples) AS item, generate_subscripts(tuples, 1) AS place FROM whole)
