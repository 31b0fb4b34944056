-- Daily totals per category of the reconciled order table.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
hist AS (
  SELECT h.order_id, p.product_name AS product, p.category, p.sub_category,
         DATE '1970-01-01' + h.order_date AS d, l.profit, l.quantity, l.sales
  FROM l JOIN h ON l.order_id = h.order_id JOIN products p ON l.product_bought = p.row_id),
fmsg AS (
  SELECT json_extract_string(value, '$.order_id') AS order_id,
         TRY_CAST(json_extract_string(value, '$.order_date') AS DATE) AS d,
         unnest(json_extract(value, '$.order_details[*]')) AS m
  FROM order_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
feed AS (
  SELECT f.order_id, p.product_name AS product, p.category, p.sub_category, f.d,
         TRY_CAST(trim(json_extract_string(m, '$.profit')) AS DECIMAL(18,4)) AS profit,
         TRY_CAST(trim(json_extract_string(m, '$.quantity')) AS INT) AS quantity,
         TRY_CAST(trim(json_extract_string(m, '$.sales')) AS DECIMAL(18,4)) AS sales
  FROM fmsg f JOIN products p ON TRY_CAST(trim(json_extract_string(m, '$.product_id')) AS BIGINT) = p.row_id),
timely AS (
  SELECT DISTINCT order_id, product, category, sub_category, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day, profit, quantity, sales
  FROM (SELECT * FROM hist UNION ALL SELECT * FROM feed))
SELECT category, sub_category, year, quarter, month, day, SUM(sales) AS sales, SUM(quantity) AS quantity, SUM(profit) AS profit FROM timely GROUP BY ALL
