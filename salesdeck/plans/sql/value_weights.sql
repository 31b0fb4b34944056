-- Share of rows per value, scaled to slots, rounded half to even.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1)
SELECT source, value, rows, CAST(round_even(rows * slots::DECIMAL(38,10) / sum(rows) OVER (PARTITION BY source), 0) AS BIGINT) AS slots
FROM (
  SELECT 'order_lines.quantity' AS source, CAST(quantity AS VARCHAR) AS value, count(*) AS rows, 1000 AS slots
  FROM l WHERE quantity IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'customers.segment', segment, count(*), 10 FROM customers WHERE segment IS NOT NULL GROUP BY 2)
