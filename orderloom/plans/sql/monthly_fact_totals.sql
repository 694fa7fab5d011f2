-- uses: fact_order_line
SELECT date_trunc('month', date_key)::DATE AS month, count(*) AS line_count, count(fault_reason) AS faulty_lines,
       count(*) FILTER (is_valid_sale) AS valid_sales, max(order_line_id) AS last_line_id,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale), 0)::DOUBLE AS revenue_usd
FROM fact_order_line
GROUP BY ALL
