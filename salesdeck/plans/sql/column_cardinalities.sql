-- Row count and distinct non-null values of every extract column.
SELECT 'row_id' AS column_name, count(*) AS row_count, count(DISTINCT row_id) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS row_count, count(DISTINCT order_date) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'ship_date' AS column_name, count(*) AS row_count, count(DISTINCT ship_date) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) AS row_count, count(DISTINCT ship_mode) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'customer_name' AS column_name, count(*) AS row_count, count(DISTINCT customer_name) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'segment' AS column_name, count(*) AS row_count, count(DISTINCT segment) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'country' AS column_name, count(*) AS row_count, count(DISTINCT country) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'city' AS column_name, count(*) AS row_count, count(DISTINCT city) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'state' AS column_name, count(*) AS row_count, count(DISTINCT state) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'postal_code' AS column_name, count(*) AS row_count, count(DISTINCT postal_code) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'region' AS column_name, count(*) AS row_count, count(DISTINCT region) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS row_count, count(DISTINCT product_id) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'category' AS column_name, count(*) AS row_count, count(DISTINCT category) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'sub_category' AS column_name, count(*) AS row_count, count(DISTINCT sub_category) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'product_name' AS column_name, count(*) AS row_count, count(DISTINCT product_name) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'sales' AS column_name, count(*) AS row_count, count(DISTINCT sales) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS row_count, count(DISTINCT quantity) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'discount' AS column_name, count(*) AS row_count, count(DISTINCT discount) AS distinct_values FROM sales_extract
UNION ALL
SELECT 'profit' AS column_name, count(*) AS row_count, count(DISTINCT profit) AS distinct_values FROM sales_extract
