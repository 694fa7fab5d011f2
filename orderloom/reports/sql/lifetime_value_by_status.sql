-- uses: valid_sales, customer_history
SELECT s.customer_id,
       CASE is_active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END AS status_at_order,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(round(sum(revenue_usd::DECIMAL(28, 4)), 2), 0)::DOUBLE AS revenue_usd
FROM valid_sales s
LEFT JOIN customer_history h
       ON h.customer_id = s.customer_id AND valid_from <= date_key AND date_key < coalesce(valid_to, 'infinity')
GROUP BY ALL
