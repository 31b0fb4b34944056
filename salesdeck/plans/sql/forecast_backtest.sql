-- Errors of the trends on the last 365 days, fitted on all days before.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
daily AS (
  SELECT DATE '1970-01-01' + h.order_date AS order_date, COUNT(DISTINCT c.customer_id) AS n,
         SUM(l.sales) AS s, SUM(l.profit) AS p
  FROM l JOIN h ON l.order_id = h.order_id JOIN customers c ON h.customer = c.customer_id
  GROUP BY 1),
b AS (SELECT MIN(order_date) AS f, MAX(order_date) AS t FROM daily),
days AS (SELECT CAST(g.generate_series AS DATE) AS order_date, b.f
         FROM b, generate_series(b.f, b.t, INTERVAL 1 DAY) g),
series AS (
  SELECT CAST(days.order_date - days.f AS DOUBLE) AS x,
         CAST(COALESCE(n, 0) AS DOUBLE) AS num_customers,
         CAST(COALESCE(s, 0) AS DOUBLE) AS overall_sales,
         CAST(COALESCE(p, 0) AS DOUBLE) AS overall_profit
  FROM days LEFT JOIN daily USING (order_date)),
long AS (
  SELECT 'num_customers' AS target, x, num_customers AS y FROM series
  UNION ALL SELECT 'overall_sales', x, overall_sales FROM series
  UNION ALL SELECT 'overall_profit', x, overall_profit FROM series),
cut AS (SELECT max(x) - 365 AS last_train FROM long),
m AS (
  SELECT target, covar_pop(x, y) / stddev_pop(x) AS z, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
         avg(x) AS mx, avg(y) AS my, count(*) AS train_days
  FROM long, cut WHERE x <= last_train GROUP BY target),
w AS (
  SELECT target, mx, my, train_days,
         CASE WHEN sx = 0 OR sy = 0 THEN 0.0
              ELSE sign(z) * greatest(abs(z) - 0.24, 0.0) / (sx * (1 + 0.06 / sy)) END AS slope
  FROM m),
e AS (
  SELECT target, train_days, my - slope * mx + slope * x - y AS error
  FROM long JOIN w USING (target), cut WHERE x > last_train)
SELECT target, train_days, count(*) AS test_days, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS root_mean_sq_error
FROM e GROUP BY target, train_days
