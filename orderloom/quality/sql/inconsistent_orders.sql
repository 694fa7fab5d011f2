-- uses: normalize_order_lines
SELECT order_id, count(*) AS line_count, count(DISTINCT [cust_id]) AS customer_count,
       count(DISTINCT order_ts) AS time_count, count(DISTINCT [status]) AS status_count,
       count(DISTINCT prod_id) FILTER (product_lines > 1) AS repeated_products
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, prod_id) AS product_lines FROM normalize_order_lines)
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING customer_count > 1 OR time_count > 1 OR status_count > 1 OR repeated_products > 0
