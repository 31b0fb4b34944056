-- Keyed feed order lines: the greatest offset, then greatest measures, win per key.
WITH fmsg AS (
  SELECT msg_offset, json_extract_string(value, '$.order_id') AS order_id,
         TRY_CAST(json_extract_string(value, '$.order_date') AS DATE) AS d,
         unnest(json_extract(value, '$.order_details[*]')) AS m
  FROM order_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fl AS (
  SELECT f.msg_offset, f.order_id, p.product_name AS product, p.category, p.sub_category, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(dayofyear(d) AS INT) AS day,
         TRY_CAST(trim(json_extract_string(m, '$.sales')) AS DECIMAL(18,4)) AS sales,
         TRY_CAST(trim(json_extract_string(m, '$.quantity')) AS INT) AS quantity,
         TRY_CAST(trim(json_extract_string(m, '$.profit')) AS DECIMAL(18,4)) AS profit
  FROM fmsg f JOIN products p ON TRY_CAST(trim(json_extract_string(m, '$.product_id')) AS BIGINT) = p.row_id)
SELECT order_id, product, category, sub_category, year, quarter, month, day, sales, quantity, profit
FROM fl QUALIFY row_number() OVER (
  PARTITION BY order_id, product, category, sub_category, year, quarter, month, day
  ORDER BY msg_offset DESC, sales DESC NULLS LAST, profit DESC NULLS LAST, quantity DESC NULLS LAST) = 1
