-- Per sold product over the complete five-table join.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
pa AS (
  SELECT p.row_id AS p_row_id, p.product_name, p.category, p.sub_category,
         avg(CAST(p.product_price AS DOUBLE)) AS product_price, SUM(l.sales) AS overall_sales,
         SUM(l.quantity) AS quantity_total, SUM(l.profit) AS overall_profit,
         COUNT(DISTINCT h.order_id) AS num_orders, COUNT(DISTINCT c.customer_id) AS num_customers
  FROM l JOIN products p ON l.product_bought = p.row_id JOIN h ON l.order_id = h.order_id
         JOIN customers c ON h.customer = c.customer_id JOIN locations loc ON l.location_bought = loc.row_id
  WHERE l.sales IS NOT NULL AND l.quantity IS NOT NULL AND l.discount IS NOT NULL AND NOT isnan(l.discount)
    AND l.profit IS NOT NULL
    AND h.ship_date IS NOT NULL AND h.ship_mode IS NOT NULL
    AND p.product_code IS NOT NULL AND p.category IS NOT NULL AND p.sub_category IS NOT NULL AND p.product_price IS NOT NULL
    AND c.customer_name IS NOT NULL AND c.segment IS NOT NULL AND c.email IS NOT NULL AND c.password IS NOT NULL AND c.username IS NOT NULL
    AND loc.country IS NOT NULL AND loc.city IS NOT NULL AND loc.state IS NOT NULL AND loc.postal_code IS NOT NULL AND loc.region IS NOT NULL
  GROUP BY ALL)
SELECT * FROM pa
