-- Distinct values of each other column for every repeated line key.
WITH dup AS (SELECT * FROM sales_extract WHERE (order_id, product_id) IN (
  SELECT (order_id, product_id) FROM sales_extract GROUP BY ALL HAVING count(*) > 1))
SELECT order_id, product_id, 'order_date' AS column_name, count(DISTINCT order_date) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'ship_date' AS column_name, count(DISTINCT ship_date) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'ship_mode' AS column_name, count(DISTINCT ship_mode) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'customer_id' AS column_name, count(DISTINCT customer_id) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'customer_name' AS column_name, count(DISTINCT customer_name) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'segment' AS column_name, count(DISTINCT segment) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'country' AS column_name, count(DISTINCT country) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'city' AS column_name, count(DISTINCT city) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'state' AS column_name, count(DISTINCT state) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'postal_code' AS column_name, count(DISTINCT postal_code) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'region' AS column_name, count(DISTINCT region) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'category' AS column_name, count(DISTINCT category) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'sub_category' AS column_name, count(DISTINCT sub_category) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'product_name' AS column_name, count(DISTINCT product_name) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'sales' AS column_name, count(DISTINCT sales) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'quantity' AS column_name, count(DISTINCT quantity) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'discount' AS column_name, count(DISTINCT discount) AS distinct_values FROM dup GROUP BY ALL
UNION ALL
SELECT order_id, product_id, 'profit' AS column_name, count(DISTINCT profit) AS distinct_values FROM dup GROUP BY ALL
