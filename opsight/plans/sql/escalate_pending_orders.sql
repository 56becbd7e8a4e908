WITH matched AS (
    SELECT *, (o_orderstatus = 'P' AND o_orderdate < DATE '1998-01-01') IS true AS changed
    FROM orders
)
SELECT
    o_orderkey,
    CASE WHEN changed THEN '1-URGENT' ELSE o_orderpriority END AS o_orderpriority,
    CASE WHEN changed THEN o_totalprice * 1.1 ELSE o_totalprice END AS o_totalprice,
    changed,
    CASE WHEN changed THEN matched.o_orderpriority END AS old_orderpriority,
    CASE WHEN changed THEN matched.o_totalprice END AS old_totalprice
FROM matched
