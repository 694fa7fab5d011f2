-- uses: standard_order_rows
SELECT DISTINCT * EXCLUDE (spelling) FROM standard_order_rows WHERE order_ts IS NOT NULL
