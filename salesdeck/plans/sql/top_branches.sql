-- Top five branches by profit per period.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
bs AS (
  SELECT loc.row_id AS l_row_id, loc.region, loc.country, loc.city, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
         SUM(l.quantity) AS quantity_total, SUM(l.sales) AS overall_sales, SUM(l.profit) AS overall_profit
  FROM l JOIN h ON l.order_id = h.order_id
         JOIN locations loc ON l.location_bought = loc.row_id,
         LATERAL (SELECT DATE '1970-01-01' + h.order_date AS d) t
  GROUP BY ALL),
scopes AS (SELECT * FROM (VALUES ('all'), ('year'), ('quarter'), ('month')) v(scope)),
scoped_bs AS (
  SELECT s.scope, x.* FROM bs x JOIN scopes s ON
    s.scope = 'all' OR (s.scope = 'year' AND x.year = 2023)
    OR (s.scope = 'quarter' AND x.year = 2023 AND x.quarter = 4)
    OR (s.scope = 'month' AND x.year = 2023 AND x.month = 11))
SELECT scope, CAST(rank AS INT) AS rank, l_row_id, city, profit, sales, quantity FROM (
  SELECT scope, l_row_id, city, SUM(overall_profit) AS profit, SUM(overall_sales) AS sales, SUM(quantity_total) AS quantity,
         row_number() OVER (PARTITION BY scope ORDER BY SUM(overall_profit) DESC NULLS LAST, l_row_id, city) AS rank
  FROM scoped_bs GROUP BY scope, l_row_id, city) WHERE rank <= 5
