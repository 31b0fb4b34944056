-- The daily metrics over every day from the first to the last order day.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
daily AS (
  SELECT DATE '1970-01-01' + h.order_date AS order_date, COUNT(DISTINCT c.customer_id) AS n,
         SUM(l.sales) AS s, SUM(l.profit) AS p
  FROM l JOIN h ON l.order_id = h.order_id JOIN customers c ON h.customer = c.customer_id
  GROUP BY 1),
b AS (SELECT MIN(order_date) AS f, MAX(order_date) AS t FROM daily),
days AS (SELECT CAST(g.generate_series AS DATE) AS order_date, b.f
         FROM b, generate_series(b.f, b.t, INTERVAL 1 DAY) g)
SELECT days.order_date, CAST(days.order_date - days.f AS INT) AS day_index,
       COALESCE(n, 0) AS num_customers, COALESCE(s, 0) AS overall_sales,
       COALESCE(p, 0) AS overall_profit
FROM days LEFT JOIN daily USING (order_date)
