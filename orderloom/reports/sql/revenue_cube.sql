-- uses: listed_sales
SELECT grouping(year, region, category_group) AS level, year, region, category_group,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0) AS units, coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM (SELECT *, year(date_key) AS year FROM listed_sales)
GROUP BY CUBE (year, region, category_group)
