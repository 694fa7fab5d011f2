-- uses: flag_order_faults
WITH lines AS (
    SELECT order_id, cust_id, prod_id, order_ts, order_date, status, quantity,
           median(quantity) OVER (PARTITION BY prod_id) AS median_quantity
    FROM flag_order_faults
    WHERE NOT is_faulty
    QUALIFY count(*) OVER (PARTITION BY prod_id) >= 20
)
SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY prod_id) AS deviation
FROM lines
QUALIFY quantity > median_quantity + 50 * greatest(deviation, 1)
