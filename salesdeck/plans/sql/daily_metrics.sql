-- Per order day: distinct known customers, summed sales and profit.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1)
SELECT DATE '1970-01-01' + h.order_date AS order_date, COUNT(DISTINCT c.customer_id) AS num_customers,
       SUM(l.sales) AS overall_sales, SUM(l.profit) AS overall_profit
FROM l JOIN h ON l.order_id = h.order_id JOIN customers c ON h.customer = c.customer_id
GROUP BY 1
