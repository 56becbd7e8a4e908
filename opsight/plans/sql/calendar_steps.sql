FROM (VALUES
    ('h', 'hour', 0, 3600), ('d', 'day', 0, 86400), ('w', 'week', 0, 604800),
    ('m', 'month', 1, 0), ('q', 'quarter', 3, 0), ('y', 'year', 12, 0)
) AS steps (partition_step, unit, step_months, step_secs)
