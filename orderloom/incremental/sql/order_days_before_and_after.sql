-- uses: clean_orders, winning_deliveries, merged_priced_lines
SELECT order_date,
       order_date IN (SELECT order_date FROM winning_deliveries
                      UNION SELECT order_date FROM clean_orders SEMI JOIN winning_deliveries USING (order_id, prod_id))
           AS touched,
       count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
       count(*) FILTER (is_after AND is_faulty) AS faulty_after,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale AND NOT is_after), 0)::DOUBLE AS revenue_before,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (is_valid_sale AND is_after), 0)::DOUBLE AS revenue_after
FROM (SELECT *, false AS is_after FROM clean_orders UNION ALL SELECT *, true FROM merged_priced_lines)
GROUP BY order_date
