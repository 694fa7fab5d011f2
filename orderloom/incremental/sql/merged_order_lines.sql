-- uses: normalize_order_lines, winning_deliveries
SELECT *, 'kept' AS action FROM normalize_order_lines ANTI JOIN winning_deliveries USING (order_id, prod_id)
UNION ALL
SELECT * EXCLUDE (changed_at, delivery_id), 'replaced'
FROM winning_deliveries SEMI JOIN normalize_order_lines USING (order_id, prod_id)
UNION ALL
SELECT * EXCLUDE (changed_at, delivery_id), 'inserted'
FROM winning_deliveries ANTI JOIN normalize_order_lines USING (order_id, prod_id)
