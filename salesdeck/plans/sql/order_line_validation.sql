-- First failed validation rule of each line, else ok.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1)
SELECT l.row_id, l.order_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) THEN 'orphan_order'
       WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.row_id = l.product_bought) THEN 'unknown_product'
       WHEN NOT EXISTS (SELECT 1 FROM locations b WHERE b.row_id = l.location_bought) THEN 'unknown_branch'
       WHEN l.discount IS NULL OR isnan(l.discount) OR l.profit IS NULL THEN 'missing_measure'
       WHEN l.quantity < 1 THEN 'negative_quantity'
       ELSE 'ok' END AS status
FROM l
