-- Daily distinct customers and totals per category and sub-category.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
j AS (
  SELECT p.category, p.sub_category, DATE '1970-01-01' + h.order_date AS d,
         c.customer_id, l.quantity, l.sales, l.profit
  FROM l JOIN h ON l.order_id = h.order_id
         JOIN products p ON l.product_bought = p.row_id
         JOIN customers c ON h.customer = c.customer_id)
SELECT category, sub_category,
       CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
       COUNT(DISTINCT customer_id) AS num_customers, SUM(sales) AS overall_sales,
       SUM(quantity) AS quantity_total, SUM(profit) AS overall_profit
FROM j GROUP BY ALL
