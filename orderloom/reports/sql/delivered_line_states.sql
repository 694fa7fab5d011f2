-- uses: standard_deliveries
SELECT DISTINCT * EXCLUDE (changed_at, delivered_at, delivery_id) FROM standard_deliveries
