-- uses: flag_order_faults, customer_snapshots
WITH lines AS (
    SELECT *, cust_id IS NOT NULL
              AND cust_id NOT IN (SELECT cust_id FROM customer_snapshots WHERE created_at < DATE '2024-07-01')
              AS is_late
    FROM flag_order_faults
)
SELECT order_id, cust_id, prod_id, order_ts, order_date, status, quantity,
       if(is_late AND NOT unknown_product, 'cust_id not in customer table', fault_reason) AS first_reason,
       fault_reason AS final_reason, NOT is_faulty AS released
FROM lines
WHERE is_faulty OR is_late
