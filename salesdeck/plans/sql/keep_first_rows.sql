-- First row of each line key.
SELECT * FROM sales_extract QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_id) = 1
