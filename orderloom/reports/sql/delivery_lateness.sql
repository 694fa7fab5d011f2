-- uses: standard_deliveries
SELECT delivered_at::DATE AS delivery_date, count(*) AS row_count,
       count(*) FILTER (delivered_at > changed_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) - count(order_ts) AS undated_rows, count(DISTINCT order_date) AS order_days,
       min(order_date) AS oldest_order_date
FROM standard_deliveries
GROUP BY ALL
