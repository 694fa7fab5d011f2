-- uses: clean_orders
SELECT currency, date_trunc('month', order_date)::DATE AS month, count(*) AS line_count,
       count(*) FILTER (age = 0) AS fresh_lines, count(*) FILTER (age > 0) AS carried_lines,
       count(*) FILTER (rate_to_usd IS NULL) AS no_rate_lines, max(age) AS max_age_days
FROM (SELECT o.*, CASE WHEN o.rate_to_usd IS NOT NULL THEN order_date - rate_date END AS age
      FROM clean_orders o ASOF LEFT JOIN clean_rates r ON r.currency = o.currency AND order_date >= rate_date)
GROUP BY ALL
