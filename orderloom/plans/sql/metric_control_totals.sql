-- uses: daily_active_users, category_revenue, top_products, top_products_by_region
-- uses: customer_lifetime_value, duplicate_orders, faulty_transactions
SELECT metric_name, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'daily_active_users', count(*), sum(m.daily_active_users) FROM daily_active_users m
    UNION ALL SELECT 'category_revenue', count(*), sum(revenue_usd) FROM category_revenue
    UNION ALL SELECT 'top_products', count(*), sum(revenue_usd) FROM top_products
    UNION ALL SELECT 'top_products_by_region', count(*), sum(revenue_usd) FROM top_products_by_region
    UNION ALL SELECT 'customer_lifetime_value', count(*), sum(lifetime_revenue_usd) FROM customer_lifetime_value
    UNION ALL SELECT 'duplicate_orders', count(*), sum(times_seen) FROM duplicate_orders
    UNION ALL SELECT 'faulty_transactions', count(*), sum(order_line_id) FROM faulty_transactions
) metrics(metric_name, row_count, total)
