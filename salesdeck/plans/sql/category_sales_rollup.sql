-- Sales per category and per category and sub-category.
SELECT CAST(2 - (grouping(category) + grouping(sub_category)) AS INT) AS level, category, sub_category, SUM(sales) AS sales
FROM sales_extract GROUP BY ROLLUP (category, sub_category) HAVING grouping(category) = 0
