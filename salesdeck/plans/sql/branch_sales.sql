-- Daily branch sales: deduplicated lines joined to headers and branches.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
j AS (
  SELECT loc.row_id AS l_row_id, loc.region, loc.country, loc.city,
         DATE '1970-01-01' + h.order_date AS d, l.quantity, l.sales, l.profit
  FROM l JOIN h ON l.order_id = h.order_id
         JOIN locations loc ON l.location_bought = loc.row_id)
SELECT l_row_id, region, country, city,
       CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
       SUM(quantity) AS quantity_total, SUM(sales) AS overall_sales, SUM(profit) AS overall_profit
FROM j GROUP BY ALL
