-- replaces: order_deliveries with landed_deliveries
-- uses: winning_deliveries
SELECT * EXCLUDE (changed_at, delivery_id), delivery_id.file_id, delivery_id.line_no FROM winning_deliveries
