-- Top five categories by summed daily distinct customers per period.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
cps AS (
  SELECT p.category, p.sub_category, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
         COUNT(DISTINCT c.customer_id) AS num_customers, SUM(l.sales) AS overall_sales,
         SUM(l.quantity) AS quantity_total, SUM(l.profit) AS overall_profit
  FROM l JOIN h ON l.order_id = h.order_id JOIN products p ON l.product_bought = p.row_id
         JOIN customers c ON h.customer = c.customer_id,
         LATERAL (SELECT DATE '1970-01-01' + h.order_date AS d) t
  GROUP BY ALL),
scopes AS (SELECT * FROM (VALUES ('all'), ('year'), ('quarter'), ('month')) v(scope)),
scoped_cps AS (
  SELECT s.scope, x.* FROM cps x JOIN scopes s ON
    s.scope = 'all' OR (s.scope = 'year' AND x.year = 2023)
    OR (s.scope = 'quarter' AND x.year = 2023 AND x.quarter = 4)
    OR (s.scope = 'month' AND x.year = 2023 AND x.month = 11))
SELECT scope, CAST(rank AS INT) AS rank, category, customers FROM (
  SELECT scope, category, SUM(num_customers) AS customers,
         row_number() OVER (PARTITION BY scope ORDER BY SUM(num_customers) DESC NULLS LAST, category NULLS FIRST) AS rank
  FROM scoped_cps GROUP BY scope, category) WHERE rank <= 5
