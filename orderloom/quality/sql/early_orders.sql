-- uses: normalize_order_lines, customer_snapshots
SELECT cust_id, created_at, first_snapshot, min(order_ts) AS first_order_ts,
       count(*) FILTER (order_date < created_at) AS early_lines,
       count(*) FILTER (order_date < first_snapshot) AS lines_before_first_snapshot
FROM normalize_order_lines
JOIN (SELECT cust_id, max(s.created_at) AS created_at, min(s.created_at) AS first_snapshot
      FROM customer_snapshots s GROUP BY ALL) USING (cust_id)
GROUP BY ALL
HAVING early_lines > 0
