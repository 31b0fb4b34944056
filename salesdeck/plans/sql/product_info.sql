-- Mean price and totals per sold product over complete lines and products.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
product_info AS (
  SELECT p.row_id AS p_row_id, p.product_name, p.category, p.sub_category,
         avg(CAST(p.product_price AS DOUBLE)) AS product_price, SUM(l.sales) AS overall_sales,
         SUM(l.quantity) AS quantity_total, SUM(l.profit) AS overall_profit
  FROM products p JOIN l ON p.row_id = l.product_bought
  WHERE p.product_name IS NOT NULL AND p.product_code IS NOT NULL AND p.category IS NOT NULL
    AND p.sub_category IS NOT NULL AND p.product_price IS NOT NULL
    AND l.order_id IS NOT NULL AND l.location_bought IS NOT NULL AND l.sales IS NOT NULL
    AND l.quantity IS NOT NULL AND l.discount IS NOT NULL AND NOT isnan(l.discount) AND l.profit IS NOT NULL
  GROUP BY ALL)
SELECT * FROM product_info
