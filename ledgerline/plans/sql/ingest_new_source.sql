-- Every order as it is staged, or the error that keeps it out.
WITH typed AS (
    SELECT *, TRY_CAST(round(TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS price,
           concat_ws(', ', CASE WHEN o_custkey IS NULL THEN 'o_custkey' END,
                           CASE WHEN o_orderstatus IS NULL THEN 'o_orderstatus' END,
                           CASE WHEN o_totalprice IS NULL THEN 'o_totalprice' END) AS missing
    FROM orders
), checked AS (
    SELECT *, CASE WHEN o_orderdate IS NULL THEN 'event_timestamp is missing'
                   WHEN missing <> '' THEN 'Missing order fields: ' || missing
                   WHEN price IS NULL THEN 'Invalid order field: o_totalprice' END AS error
    FROM typed
)
SELECT o_orderkey,
       CASE WHEN error IS NULL THEN o_custkey END AS o_custkey,
       CASE WHEN error IS NULL THEN o_orderstatus END AS o_orderstatus,
       CASE WHEN error IS NULL THEN price END AS o_totalprice,
       CASE WHEN error IS NULL THEN o_orderpriority END AS o_orderpriority,
       CASE WHEN error IS NULL THEN o_orderdate END AS event_timestamp,
       error AS error_message
FROM checked
