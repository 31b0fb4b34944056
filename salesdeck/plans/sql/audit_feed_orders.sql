-- Feed lines of each order against the lines in its history.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
m AS (
  SELECT json_extract_string(value, '$.order_id') AS order_id, unnest(json_extract(value, '$.order_details[*]')) AS d
  FROM (SELECT DISTINCT value FROM order_feed) WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (
  SELECT order_id, COUNT(*) AS n, SUM(TRY_CAST(trim(json_extract_string(d, '$.quantity')) AS INT)) AS q,
         SUM(TRY_CAST(trim(json_extract_string(d, '$.sales')) AS DECIMAL(18,4))) AS s
  FROM m WHERE order_id IS NOT NULL GROUP BY order_id),
g AS (SELECT order_id, COUNT(*) AS n, SUM(quantity) AS q, SUM(sales) AS s FROM l GROUP BY order_id)
SELECT f.order_id, f.n AS feed_lines, f.q AS feed_quantity, f.s AS feed_sales, COALESCE(g.n, 0) AS history_lines,
       g.q AS history_quantity, g.s AS history_sales,
       CASE WHEN g.n IS NULL THEN 'missing'
            WHEN f.n = g.n AND f.q IS NOT DISTINCT FROM g.q AND f.s IS NOT DISTINCT FROM g.s THEN 'equal'
            ELSE 'different' END AS status
FROM f LEFT JOIN g ON g.order_id = f.order_id
