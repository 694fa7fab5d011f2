-- uses: clean_orders, repriced_lines
SELECT order_date, currency, max(rate_to_usd) FILTER (NOT is_new) AS old_rate,
       max(rate_to_usd) FILTER (is_new) AS new_rate, count(*) FILTER (is_new) AS line_count,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale AND NOT is_new), 0)::DOUBLE AS old_revenue_usd,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale AND is_new), 0)::DOUBLE AS new_revenue_usd
FROM (SELECT *, false AS is_new FROM clean_orders UNION ALL SELECT *, true FROM repriced_lines)
GROUP BY order_date, currency
HAVING old_rate IS DISTINCT FROM new_rate
