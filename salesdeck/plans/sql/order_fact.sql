-- Complete lines summed per order, date, customer, product and branch.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
order_fact AS (
  SELECT h.order_id, DATE '1970-01-01' + h.order_date AS order_date, h.customer, l.product_bought,
         l.location_bought, avg(CAST(p.product_price AS DOUBLE)) AS product_price,
         SUM(l.sales) AS overall_sales, SUM(l.quantity) AS quantity_total, SUM(l.profit) AS overall_profit,
         CAST(year(DATE '1970-01-01' + h.order_date) AS INT) AS year,
         CAST(month(DATE '1970-01-01' + h.order_date) AS INT) AS month
  FROM l JOIN h ON l.order_id = h.order_id JOIN products p ON l.product_bought = p.row_id
  WHERE l.sales IS NOT NULL AND l.quantity IS NOT NULL AND l.discount IS NOT NULL AND NOT isnan(l.discount)
    AND l.profit IS NOT NULL AND l.location_bought IS NOT NULL
    AND h.order_date IS NOT NULL AND h.ship_date IS NOT NULL AND h.ship_mode IS NOT NULL AND h.customer IS NOT NULL
    AND p.product_name IS NOT NULL AND p.product_code IS NOT NULL AND p.category IS NOT NULL
    AND p.sub_category IS NOT NULL AND p.product_price IS NOT NULL
  GROUP BY h.order_id, h.order_date, h.customer, l.product_bought, l.location_bought)
SELECT * FROM order_fact
