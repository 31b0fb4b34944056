-- Customers by the month of their first order, and those who order in each later month.
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id, ingest_ts) = 1),
o AS (
  SELECT h.customer, h.order_id, date_trunc('month', DATE '1970-01-01' + h.order_date)::DATE AS month,
         (SELECT sum(sales) FROM l WHERE l.order_id = h.order_id) AS sales
  FROM h WHERE h.customer IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM o),
size AS (SELECT cohort_month, count(DISTINCT customer) AS cohort_customers FROM c GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / any_value(cohort_customers) AS retention,
       count(*) AS orders, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
FROM c JOIN size USING (cohort_month) GROUP BY cohort_month, month
