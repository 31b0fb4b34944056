-- Lines repriced against the catalogue, the discount rounded half to even exactly.
WITH l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
pl AS (
  SELECT l.row_id, l.sales, p.product_price * l.quantity AS expected,
         CAST(l.sales * 10000 AS HUGEINT) AS s4, CAST(p.product_price * l.quantity * 10000 AS HUGEINT) AS e4
  FROM l JOIN products p ON l.product_bought = p.row_id),
fr AS (
  SELECT *, CASE WHEN e4 > 0 THEN 100 * (e4 - s4) ELSE 100 * (s4 - e4) END AS a, abs(e4) AS b,
         CASE WHEN e4 IS NULL OR s4 IS NULL OR e4 = 0 THEN NULL
              WHEN (e4 > 0 AND s4 >= e4) OR (e4 < 0 AND s4 <= e4) THEN 0 ELSE 1 END AS below
  FROM pl),
q AS (SELECT *, a // b AS q0, a - (a // b) * b AS rem FROM fr WHERE below = 1)
SELECT fr.row_id, CAST(fr.expected AS DECIMAL(28,4)) AS expected_sales,
       CASE WHEN fr.below = 0 THEN 0.0 WHEN fr.below = 1 THEN
         CAST(q.q0 + CASE WHEN 2 * q.rem > q.b THEN 1 WHEN 2 * q.rem = q.b THEN q.q0 % 2 ELSE 0 END AS DOUBLE) / 100 END AS discount,
       CAST(fr.sales - fr.expected AS DECIMAL(28,4)) AS profit
FROM fr LEFT JOIN q USING (row_id)
