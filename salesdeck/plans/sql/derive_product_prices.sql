-- Mean unit price of each product's lines.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1)
SELECT p.row_id, p.product_name, p.product_price, CAST(d.v AS DOUBLE) AS derived_price
FROM products p LEFT JOIN (
  SELECT product_bought, avg(sales / quantity) AS v FROM l
  WHERE sales IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0 GROUP BY 1) d ON d.product_bought = p.row_id
