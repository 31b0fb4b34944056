-- Every customer without login fields.
SELECT customer_id, customer_name, segment AS customer_segment FROM customers
