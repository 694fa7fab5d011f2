-- uses: listed_sales
WITH months AS (
    SELECT category_group, date_trunc('month', date_key)::DATE AS month,
           coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
    FROM listed_sales
    GROUP BY ALL
)
SELECT m.*, m.revenue_usd / nullif(a.revenue_usd, 0) AS month_ratio,
       m.revenue_usd / nullif(b.revenue_usd, 0) AS year_ratio
FROM months m
LEFT JOIN months a ON a.category_group IS NOT DISTINCT FROM m.category_group AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category_group IS NOT DISTINCT FROM m.category_group AND b.month = m.month - INTERVAL 1 YEAR
