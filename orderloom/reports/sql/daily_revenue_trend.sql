-- uses: valid_sales, dim_date
WITH days AS (
    SELECT region, date_key, coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
    FROM (SELECT region, date_key, revenue_usd FROM valid_sales
          UNION ALL
          SELECT region, unnest((SELECT list(date_key) FROM dim_date)), 0
          FROM (SELECT DISTINCT region FROM valid_sales))
    GROUP BY ALL
)
SELECT *, avg(revenue_usd) OVER (PARTITION BY region ORDER BY date_key ROWS 6 PRECEDING) AS average_7d,
       sum(revenue_usd) OVER (PARTITION BY region, year(date_key) ORDER BY date_key) AS year_to_date
FROM days
