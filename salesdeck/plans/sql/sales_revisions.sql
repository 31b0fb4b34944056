-- Sales of each order month by the month in which line and order had both landed.
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id, ingest_ts) = 1),
j AS (
  SELECT date_trunc('month', DATE '1970-01-01' + h.order_date)::DATE AS order_month,
         date_trunc('month', greatest(l.ingest_ts, h.ingest_ts))::DATE AS known, l.sales
  FROM l JOIN h USING (order_id)),
g AS (
  SELECT order_month, CAST(date_diff('month', order_month, known) AS INT) AS months_late, count(*) AS lines, sum(sales) AS sales
  FROM j GROUP BY ALL),
t AS (
  SELECT *, sum(sales) OVER (PARTITION BY order_month ORDER BY months_late) AS sales_to_date,
         sum(sales) OVER (PARTITION BY order_month) AS whole FROM g)
SELECT order_month, months_late, lines, CAST(sales AS DECIMAL(28,4)) AS sales, CAST(sales_to_date AS DECIMAL(28,4)) AS sales_to_date,
       CASE WHEN whole <> 0 THEN sales_to_date::DOUBLE / whole::DOUBLE END AS share_to_date
FROM t
