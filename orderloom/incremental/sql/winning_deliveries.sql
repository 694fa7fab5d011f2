-- uses: standard_deliveries
SELECT * EXCLUDE (delivered_at)
FROM standard_deliveries
WHERE order_id IS NOT NULL AND prod_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, prod_id
                           ORDER BY changed_at DESC NULLS LAST, delivered_at DESC, delivery_id DESC) = 1
