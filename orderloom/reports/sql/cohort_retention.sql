-- uses: flag_order_faults
WITH sales AS (
    SELECT cust_id, order_date, date_trunc('month', min(order_date) OVER (PARTITION BY cust_id))::DATE AS cohort_month
    FROM flag_order_faults
    WHERE is_valid_sale
)
SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since, count(DISTINCT cust_id) AS buyers,
       cohort_size, buyers / cohort_size AS retention
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT cust_id) AS cohort_size FROM sales GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
