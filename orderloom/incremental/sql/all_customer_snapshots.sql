SELECT * FROM raw_customers UNION ALL BY NAME SELECT * EXCLUDE (delivery_id, delivered_at) FROM customer_deliveries
