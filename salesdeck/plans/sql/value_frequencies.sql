-- Rows per non-null value of the profiled columns.
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'ship_mode' AS column_name, ship_mode AS value FROM sales_extract
UNION ALL
  SELECT 'segment' AS column_name, segment AS value FROM sales_extract
UNION ALL
  SELECT 'country' AS column_name, country AS value FROM sales_extract
UNION ALL
  SELECT 'region' AS column_name, region AS value FROM sales_extract
UNION ALL
  SELECT 'state' AS column_name, state AS value FROM sales_extract
UNION ALL
  SELECT 'category' AS column_name, category AS value FROM sales_extract
UNION ALL
  SELECT 'sub_category' AS column_name, sub_category AS value FROM sales_extract
UNION ALL
  SELECT 'order_date', strftime(order_date, '%Y-%m-%d') FROM sales_extract)
WHERE value IS NOT NULL GROUP BY ALL
