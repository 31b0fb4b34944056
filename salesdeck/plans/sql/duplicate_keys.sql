-- Line keys on more than one extract row.
SELECT order_id, product_id, count(*) AS occurrences FROM sales_extract GROUP BY ALL HAVING count(*) > 1
