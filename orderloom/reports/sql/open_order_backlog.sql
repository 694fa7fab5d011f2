-- replaces: normalize_order_lines with delivered_line_states
-- uses: standard_deliveries, clean_orders
WITH changes AS (
    SELECT *, changed_at::DATE AS changed_on
    FROM standard_deliveries
    WHERE order_id IS NOT NULL AND prod_id IS NOT NULL AND order_ts IS NOT NULL AND changed_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS snapshot_date FROM changes
), latest AS (
    SELECT snapshot_date, order_id, cust_id, prod_id, order_ts, status, quantity
    FROM days JOIN changes ON changed_on <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, order_id, prod_id
                               ORDER BY changed_at DESC, delivered_at DESC, delivery_id DESC) = 1
)
SELECT snapshot_date, status, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS open_usd,
       count(*) FILTER (snapshot_date - order_date > 7) AS overdue_lines
FROM latest JOIN clean_orders USING (order_id, cust_id, prod_id, order_ts, status, quantity)
WHERE NOT is_faulty AND status IN ('created', 'paid')
GROUP BY ALL
