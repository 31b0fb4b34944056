-- Extract lines with dense first-seen product and location keys.
WITH prod AS (
  SELECT product_id, product_name, category, sub_category, row_number() OVER (ORDER BY min(row_id)) - 1 AS product_key
  FROM sales_extract GROUP BY ALL),
loc AS (
  SELECT country, city, state, postal_code, region, row_number() OVER (ORDER BY min(row_id)) - 1 AS location_key
  FROM sales_extract GROUP BY ALL),
keyed AS (
  SELECT e.*, prod.product_key, loc.location_key FROM sales_extract e
  JOIN prod ON e.product_id IS NOT DISTINCT FROM prod.product_id AND e.product_name IS NOT DISTINCT FROM prod.product_name
           AND e.category IS NOT DISTINCT FROM prod.category AND e.sub_category IS NOT DISTINCT FROM prod.sub_category
  JOIN loc ON e.country IS NOT DISTINCT FROM loc.country AND e.city IS NOT DISTINCT FROM loc.city
          AND e.state IS NOT DISTINCT FROM loc.state AND e.postal_code IS NOT DISTINCT FROM loc.postal_code
          AND e.region IS NOT DISTINCT FROM loc.region)
SELECT row_id, order_id, product_key, location_key, sales, quantity, discount, profit FROM keyed
