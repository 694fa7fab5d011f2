-- uses: valid_sales, customer_history
SELECT year(date_key) AS year, h.region AS region_at_order, s.region AS current_region, count(*) AS line_count,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM valid_sales s ASOF LEFT JOIN customer_history h ON h.customer_id = s.customer_id AND date_key >= valid_from
GROUP BY ALL
