-- uses: flag_order_faults
SELECT key_name, key_value, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       min(order_date) AS first_seen, max(order_date) AS last_seen
FROM (SELECT 'cust_id' AS key_name, cust_id AS key_value, * FROM flag_order_faults WHERE unknown_customer
      UNION ALL
      SELECT 'prod_id', prod_id, * FROM flag_order_faults WHERE unknown_product)
GROUP BY ALL
