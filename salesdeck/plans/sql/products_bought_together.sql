-- Pairs of products in one order, against what chance would give.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
b AS (SELECT DISTINCT order_id, product_bought AS p FROM l WHERE order_id IS NOT NULL AND product_bought IS NOT NULL),
c AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
pairs AS (
  SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, c.n AS orders_b,
       orders_together / (SELECT COUNT(DISTINCT order_id) FROM b) AS support,
       orders_together / a.n AS confidence_a_b, orders_together / c.n AS confidence_b_a,
       orders_together / a.n / (c.n / (SELECT COUNT(DISTINCT order_id) FROM b)) AS lift
FROM pairs JOIN c a ON a.p = product_a JOIN c ON c.p = product_b
