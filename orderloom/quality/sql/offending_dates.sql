WITH dates AS (
    SELECT 'raw_orders' AS table_name, order_date AS text, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):\d\d' AS shape,
           try_strptime(order_date, '%m/%d/%Y %H:%M') AS parsed
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', created_at, '\d{1,2}/\d{1,2}/\d{4}', try_strptime(created_at, '%m/%d/%Y')
    FROM raw_customers WHERE created_at <> ''
    UNION ALL
    SELECT 'raw_rates', rate_date, '\d{4}-\d\d-\d\d', try_strptime(rate_date, '%Y-%m-%d') FROM raw_rates
), counted AS (
    SELECT table_name, nullif(text, '') AS raw_value, shape, parsed, count(*) AS row_count FROM dates GROUP BY ALL
)
SELECT table_name, raw_value, row_count
FROM counted
WHERE (year(parsed) >= 1 AND regexp_full_match(raw_value, shape)) IS NOT TRUE
