-- Customer ids with several names; names with more than two product ids.
SELECT 'names_per_customer' AS "check", customer_id AS key_value, count(DISTINCT customer_name) AS distinct_values
FROM sales_extract GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1
UNION ALL
SELECT 'ids_per_product_name', product_name, count(DISTINCT product_id)
FROM sales_extract GROUP BY product_name HAVING count(DISTINCT product_id) > 2
