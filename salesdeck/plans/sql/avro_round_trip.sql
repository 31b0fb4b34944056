-- The order feed unchanged.
SELECT msg_offset, topic, msg_key, value, broker_ts FROM order_feed
