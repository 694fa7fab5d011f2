-- uses: customer_lifetime_value
SELECT customer_status, customer_type, count(*) AS customer_count, count(*) FILTER (order_count > 0) AS buyer_count,
       sum(lifetime_revenue_usd) AS total_usd, avg(lifetime_revenue_usd) AS mean_usd,
       quantile_cont(lifetime_revenue_usd, 0.5) AS median_usd, quantile_cont(lifetime_revenue_usd, 0.9) AS p90_usd
FROM customer_lifetime_value
GROUP BY ALL
