-- Extract addresses missing from the branch table as new branch rows.
WITH cand AS (SELECT DISTINCT country, state, postal_code, city FROM sales_extract),
new AS (
  SELECT c.* FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM locations x WHERE x.country IS NOT DISTINCT FROM c.country AND x.state IS NOT DISTINCT FROM c.state
      AND x.postal_code IS NOT DISTINCT FROM c.postal_code AND x.city IS NOT DISTINCT FROM c.city)),
reg AS (SELECT state, min(region) AS region FROM locations WHERE state IS NOT NULL GROUP BY state)
SELECT CAST((SELECT max(row_id) FROM locations) + row_number() OVER (ORDER BY n.country NULLS FIRST, n.state NULLS FIRST, n.postal_code NULLS FIRST, n.city NULLS FIRST) AS BIGINT) AS row_id,
       n.country, n.city, n.state, n.postal_code, COALESCE(r.region, 'Unknown') AS region
FROM new n LEFT JOIN reg r ON r.state = n.state
