-- uses: fact_order_line, dim_customer, dim_product, dim_date
WITH verdicts AS (
    SELECT 'unique_customer' AS test_name, count(customer_id) OVER (PARTITION BY customer_id) = 1 AS ok
    FROM dim_customer
    UNION ALL SELECT 'unique_product', count(product_id) OVER (PARTITION BY product_id) = 1 FROM dim_product
    UNION ALL SELECT 'unique_rate', count(currency) OVER (PARTITION BY rate_date, currency) = 1 FROM clean_rates
    UNION ALL SELECT 'unique_order_product', count(order_id || product_id) OVER (PARTITION BY order_id, product_id) = 1
              FROM fact_order_line
    UNION ALL SELECT 'customer_exists', customer_id IN (SELECT customer_id FROM dim_customer) FROM fact_order_line
    UNION ALL SELECT 'product_exists', product_id IN (SELECT product_id FROM dim_product) FROM fact_order_line
    UNION ALL SELECT 'date_exists', date_key IN (SELECT date_key FROM dim_date) FROM fact_order_line
    UNION ALL SELECT 'quantity_positive', quantity > 0 FROM fact_order_line
    UNION ALL SELECT 'rate_present', rate_to_usd IS NOT NULL FROM fact_order_line
)
SELECT name AS test_name, count(v.test_name) AS rows_tested, count(v.test_name) FILTER (ok IS NOT TRUE) AS failing_rows,
       failing_rows = 0 AS passed
FROM unnest(['unique_customer', 'unique_product', 'unique_rate', 'unique_order_product', 'customer_exists',
             'product_exists', 'date_exists', 'quantity_positive', 'rate_present']) tests(name)
LEFT JOIN verdicts v ON v.test_name = name
GROUP BY name
