-- uses: clean_orders
SELECT date_trunc('hour', order_ts) AS hour_start, currency, count(*) AS line_count,
       count(*) - count(o.revenue_usd) AS unpriced_lines, sum(quantity) AS units,
       coalesce(sum(o.revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM clean_orders o
WHERE is_valid_sale
GROUP BY ALL
