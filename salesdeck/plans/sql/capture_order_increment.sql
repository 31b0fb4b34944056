-- Order lines beyond mark 0, once per row id, by first arrival day.
SELECT row_id, arg_min(order_id, ingest_ts) AS order_id, arg_min(product_bought, ingest_ts) AS product_bought,
       arg_min(location_bought, ingest_ts) AS location_bought, arg_min(sales, ingest_ts) AS sales,
       arg_min(quantity, ingest_ts) AS quantity, arg_min(discount, ingest_ts) AS discount,
       arg_min(profit, ingest_ts) AS profit, CAST(min(ingest_ts) AS DATE) AS ingest_date
FROM order_lines WHERE row_id > 0 GROUP BY row_id
