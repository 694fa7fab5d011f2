-- uses: clean_orders, customer_history, final_customer_history
SELECT cust_id AS customer_id,
       CASE earlier.is_active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END AS old_status,
       CASE later.is_active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END AS new_status,
       count(*) AS line_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM clean_orders
ASOF LEFT JOIN customer_history earlier ON earlier.customer_id = cust_id AND order_date >= earlier.valid_from
ASOF LEFT JOIN final_customer_history later ON later.customer_id = cust_id AND order_date >= later.valid_from
WHERE is_valid_sale AND old_status <> new_status
GROUP BY ALL
