-- uses: fact_order_line
SELECT date_trunc('month', date_key)::DATE AS month, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       min(order_line_id) AS first_line_id, max(order_line_id) AS last_line_id
FROM fact_order_line
GROUP BY ALL
