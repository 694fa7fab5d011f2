-- uses: clean_orders
WITH stages AS (
    SELECT 'raw' AS stage, order_date FROM standard_order_rows
    UNION ALL BY NAME SELECT 'distinct' AS stage, order_date FROM normalize_order_lines
    UNION ALL BY NAME SELECT 'fact' AS stage, order_date, is_faulty, is_valid_sale, status FROM clean_orders
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) FILTER (stage = 'raw') AS raw_rows,
       count(order_date) FILTER (stage = 'raw') - count(*) FILTER (stage = 'distinct') AS duplicates_removed,
       count(*) FILTER (stage = 'fact') - count(*) FILTER (stage = 'distinct') AS rows_added,
       count(*) FILTER (stage = 'fact') AS fact_lines,
       count(*) FILTER (is_faulty) AS faulty_lines,
       count(*) FILTER (is_valid_sale) AS valid_sales,
       count(*) FILTER (NOT is_faulty AND status = 'cancelled') AS cancelled_lines,
       count(*) FILTER (NOT is_faulty AND status IS NULL) AS no_status_lines,
       count(*) FILTER (NOT is_faulty AND status NOT IN ('paid', 'shipped', 'cancelled')) AS activity_only_lines
FROM stages
GROUP BY ALL
