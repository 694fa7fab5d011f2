-- uses: fact_order_line
SELECT order_id, first(customer_id ORDER BY order_line_id) AS customer_id,
       first(order_ts ORDER BY order_line_id) AS order_ts, count(*) AS line_count,
       count(*) FILTER (is_faulty) AS faulty_lines, count(*) FILTER (is_valid_sale) AS valid_lines,
       coalesce(sum(quantity) FILTER (is_valid_sale), 0) AS units,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale), 0)::DOUBLE AS revenue_usd
FROM fact_order_line
WHERE order_id IS NOT NULL
GROUP BY order_id
