-- uses: dim_customer
SELECT *, (SELECT count(*) FROM raw_customers WHERE cust_id = customer_id) AS snapshot_count FROM dim_customer
