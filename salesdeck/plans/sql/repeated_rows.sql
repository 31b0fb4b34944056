-- Rows after each line key's first.
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_id) AS INT) AS occurrence FROM sales_extract)
WHERE occurrence > 1
