-- uses: valid_sales
SELECT year(date_key) AS year, dayname(date_key) AS day_name, s.currency, count(*) AS line_count,
       count(rate_date) AS same_day_rate_lines, sum(quantity) AS units,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM valid_sales s LEFT JOIN clean_rates r ON r.currency = s.currency AND rate_date = date_key
GROUP BY ALL
