-- uses: normalize_order_lines
WITH lines AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY cust_id ORDER BY order_ts) + INTERVAL 30 MINUTE AS opens
    FROM normalize_order_lines
    WHERE cust_id IS NOT NULL
)
SELECT cust_id, min(order_ts) AS first_ts, max(order_ts) AS last_ts, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cust_id ORDER BY order_ts) AS session FROM lines)
GROUP BY cust_id, session
