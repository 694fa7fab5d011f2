-- uses: standard_deliveries
SELECT p.order_id, p.prod_id, p.changed_at AS paid_at, min(s.changed_at) AS shipped_at,
       epoch(min(s.changed_at) - p.changed_at) AS wait_seconds
FROM standard_deliveries p
LEFT JOIN (SELECT * FROM standard_deliveries WHERE status = 'shipped') s
       ON s.order_id = p.order_id AND s.prod_id = p.prod_id
      AND s.changed_at BETWEEN p.changed_at AND p.changed_at + INTERVAL 72 HOUR
WHERE p.status = 'paid' AND p.order_id IS NOT NULL AND p.prod_id IS NOT NULL AND p.changed_at IS NOT NULL
GROUP BY p.order_id, p.prod_id, p.changed_at
