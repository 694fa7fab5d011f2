-- uses: flag_order_faults
SELECT DISTINCT order_id, prod_id FROM flag_order_faults WHERE is_valid_sale AND order_id IS NOT NULL
