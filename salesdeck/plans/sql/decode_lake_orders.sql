-- Landed orders once per row id with calendar dates.
WITH h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1)
SELECT row_id, order_id, DATE '1970-01-01' + order_date AS order_date, DATE '1970-01-01' + ship_date AS ship_date, ship_mode, customer FROM h
