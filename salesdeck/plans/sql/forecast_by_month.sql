-- Forecast sums per month over the first 30, 90 and 365 forecast days.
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
         CAST(COALESCE(n, 0) AS DOUBLE) AS yn, CAST(COALESCE(s, 0) AS DOUBLE) AS ys,
         CAST(COALESCE(p, 0) AS DOUBLE) AS yp
  FROM days LEFT JOIN daily USING (order_date)),
long AS (
  SELECT 'n' AS target, x, yn AS y FROM series
  UNION ALL SELECT 's', x, ys FROM series
  UNION ALL SELECT 'p', x, yp FROM series),
m AS (
  SELECT target, covar_pop(x, y) / stddev_pop(x) AS z, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
         avg(x) AS mx, avg(y) AS my, max(x) AS last_x
  FROM long GROUP BY target),
w AS (
  SELECT target, last_x, my, mx,
         CASE WHEN sx = 0 OR sy = 0 THEN 0.0
              ELSE sign(z) * greatest(abs(z) - 0.24, 0.0) / (sx * (1 + 0.06 / sy)) END AS slope
  FROM m),
coef AS (
  SELECT max(last_x) AS last_x,
         max(CASE WHEN target = 'n' THEN slope END) AS wn, max(CASE WHEN target = 'n' THEN my - slope * mx END) AS bn,
         max(CASE WHEN target = 's' THEN slope END) AS ws, max(CASE WHEN target = 's' THEN my - slope * mx END) AS bs,
         max(CASE WHEN target = 'p' THEN slope END) AS wp, max(CASE WHEN target = 'p' THEN my - slope * mx END) AS bp
  FROM w),
pred AS (
  SELECT k.generate_series AS step, CAST(b.t + CAST(k.generate_series AS INT) AS DATE) AS d,
         CAST(trunc(coef.bn + coef.wn * (coef.last_x + k.generate_series)) AS INT) AS n,
         CAST(trunc(coef.bs + coef.ws * (coef.last_x + k.generate_series)) AS INT) AS s,
         CAST(trunc(coef.bp + coef.wp * (coef.last_x + k.generate_series)) AS INT) AS p
  FROM b, coef, generate_series(1, 365) k),
hz AS (SELECT * FROM (VALUES (30), (90), (365)) v(horizon))
SELECT horizon, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       SUM(n) AS pred_num_customers, SUM(s) AS pred_sales, SUM(p) AS pred_profit
FROM pred JOIN hz ON step <= horizon GROUP BY ALL
