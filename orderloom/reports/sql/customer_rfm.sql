-- uses: valid_sales
WITH buyers AS (
    SELECT customer_id, (SELECT max(date_key) FROM valid_sales) - max(date_key) AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS monetary_usd
    FROM valid_sales
    GROUP BY customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // count(*) OVER () AS m_score
FROM buyers
