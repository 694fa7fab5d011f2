-- uses: flag_order_faults
SELECT order_id, cust_id, prod_id, order_ts, order_date, status, quantity,
       concat_ws('; ', CASE WHEN unknown_product THEN 'prod_id not in product table' END,
                       CASE WHEN unknown_customer THEN 'cust_id not in customer table' END,
                       CASE WHEN bad_quantity THEN 'non-integer or zero quantity' END,
                       CASE WHEN missing_customer THEN 'missing cust_id' END) AS reasons
FROM flag_order_faults
WHERE is_faulty
UNION ALL
SELECT * EXCLUDE (spelling), 'unreadable order date' FROM standard_order_rows WHERE order_ts IS NULL
