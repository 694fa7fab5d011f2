-- uses: active_customer_days, dim_date
WITH seen AS (
    SELECT region, cust_id, order_date, unnest(range(30))::INT AS age FROM active_customer_days
    UNION ALL
    SELECT region, NULL, unnest((SELECT list(date_key) FROM dim_date)), 0
    FROM (SELECT DISTINCT region FROM active_customer_days)
)
SELECT region, date_key, count(DISTINCT cust_id) FILTER (age < 1) AS active_1d,
       count(DISTINCT cust_id) FILTER (age < 7) AS active_7d, count(DISTINCT cust_id) AS active_30d
FROM seen JOIN dim_date ON date_key = order_date + age
GROUP BY ALL
