-- uses: fact_order_line, dim_customer
SELECT date_trunc('month', date_key)::DATE AS month, customer_type, count(*) AS line_count,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (status = 'created'), 0)::DOUBLE AS created_usd,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (status = 'paid'), 0)::DOUBLE AS paid_usd,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (status = 'shipped'), 0)::DOUBLE AS shipped_usd,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (status = 'cancelled'), 0)::DOUBLE AS cancelled_usd,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_usual IS NOT TRUE), 0)::DOUBLE AS other_usd
FROM (SELECT *, status IN ('created', 'paid', 'shipped', 'cancelled') AS is_usual FROM fact_order_line)
JOIN dim_customer USING (customer_id)
WHERE NOT is_faulty
GROUP BY ALL
