-- Every feed message with its UTC arrival day.
SELECT msg_offset, value, CAST(broker_ts AS DATE) AS ingest_date FROM order_feed
