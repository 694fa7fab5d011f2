-- replaces: normalize_order_lines with winning_landed_records
-- replaces: clean_rates with merged_rates
-- uses: clean_orders
SELECT priced.*, file_id, line_no FROM clean_orders priced JOIN normalize_order_lines USING (order_id, prod_id)
