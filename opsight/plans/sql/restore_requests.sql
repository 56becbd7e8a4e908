SELECT
    instance_id, request_no::INT AS request_no, request.backup_id, request.point,
    timezone('UTC', try_strptime(
        replace(regexp_extract(request.point, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d$'), 'T', ' '),
        '%Y-%m-%d %H:%M:%S'
    )) AS requested_at,
    [
        TRY_CAST(regexp_extract(request.point, '\.(\d+):(\d+)$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(request.point, '\.(\d+):(\d+)$', 2) AS BIGINT)
    ] AS place
FROM instances, unnest(restore_requests) WITH ORDINALITY AS listed(request, request_no)
WHERE request IS NOT NULL
