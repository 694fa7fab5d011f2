-- uses: standard_deliveries
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, delivered_at) - unnest([0, 6, 12, 18]) * INTERVAL 1 HOUR AS window_start,
           order_ts IS NOT NULL
                 AND cust_id IN (SELECT cust_id FROM raw_customers)
                 AND prod_id IN (SELECT prod_id FROM raw_products)
                 AND isfinite(quantity) AND quantity >= 1 AND quantity = floor(quantity) AS is_sound
    FROM standard_deliveries
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (is_sound IS NOT TRUE) AS rejected_rows,
       rejected_rows / row_count AS reject_rate, 10 * rejected_rows > row_count AS alert
FROM windowed
GROUP BY window_start
