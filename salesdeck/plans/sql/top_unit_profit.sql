-- Ten names with the highest single-line profit per unit.
SELECT product_name, CAST(max(CASE WHEN quantity <> 0 THEN profit / quantity END) AS DOUBLE) AS max_unit_profit
FROM sales_extract GROUP BY product_name HAVING max_unit_profit IS NOT NULL
ORDER BY max_unit_profit DESC, product_name LIMIT 10
