-- Page three of branch sales by profit.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
bs AS (
  SELECT loc.row_id AS l_row_id, loc.region, loc.country, loc.city, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
         SUM(l.quantity) AS quantity_total, SUM(l.sales) AS overall_sales, SUM(l.profit) AS overall_profit
  FROM l JOIN h ON l.order_id = h.order_id
         JOIN locations loc ON l.location_bought = loc.row_id,
         LATERAL (SELECT DATE '1970-01-01' + h.order_date AS d) t
  GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY overall_profit DESC NULLS LAST, l_row_id, year, day) AS INT) AS position, *
  FROM bs) WHERE position BETWEEN 21 AND 30
