-- Row counts at each level of the address hierarchy.
SELECT CAST(5 - (grouping(country) + grouping(region) + grouping(state) + grouping(city) + grouping(postal_code)) AS INT) AS level,
       country, region, state, city, postal_code, count(*) AS rows
FROM sales_extract GROUP BY ROLLUP (country, region, state, city, postal_code)
HAVING grouping(country) = 0
