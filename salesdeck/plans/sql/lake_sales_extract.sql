-- One flat row per order line; a missing match leaves nulls.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
first_h AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1)
SELECT l.row_id, l.order_id, DATE '1970-01-01' + h.order_date AS order_date,
       DATE '1970-01-01' + h.ship_date AS ship_date, h.ship_mode, h.customer AS customer_id,
       c.customer_name, c.segment, b.country, b.city, b.state, b.postal_code, b.region,
       p.product_code AS product_id, p.category, p.sub_category, p.product_name,
       l.sales, l.quantity, l.discount, l.profit
FROM l LEFT JOIN first_h h ON h.order_id = l.order_id
       LEFT JOIN c ON c.customer_id = h.customer
       LEFT JOIN products p ON p.row_id = l.product_bought
       LEFT JOIN locations b ON b.row_id = l.location_bought
