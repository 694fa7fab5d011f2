-- uses: normalize_order_lines
SELECT *,
       unknown_product OR unknown_customer OR bad_quantity OR missing_customer AS is_faulty,
       CASE WHEN unknown_product THEN 'prod_id not in product table'
            WHEN unknown_customer THEN 'cust_id not in customer table'
            WHEN bad_quantity THEN 'non-integer or zero quantity'
            WHEN missing_customer THEN 'missing cust_id' END AS fault_reason,
       coalesce(NOT is_faulty AND status IN ('paid', 'shipped'), false) AS is_valid_sale
FROM (
    SELECT *,
           NOT EXISTS (FROM raw_products p WHERE p.prod_id = l.prod_id) AS unknown_product,
           cust_id IS NOT NULL AND NOT EXISTS (FROM raw_customers c WHERE c.cust_id = l.cust_id) AS unknown_customer,
           (isfinite(quantity) AND quantity >= 1 AND quantity = floor(quantity)) IS NOT TRUE AS bad_quantity,
           cust_id IS NULL AS missing_customer
    FROM normalize_order_lines l
)
