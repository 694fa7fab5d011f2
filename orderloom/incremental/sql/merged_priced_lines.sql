-- A full rebuild from the merged lines.
-- replaces: normalize_order_lines with merged_order_lines
-- uses: clean_orders
SELECT * FROM clean_orders
