-- uses: valid_sales
SELECT date_trunc('month', date_key)::DATE AS month, s.currency,
       coalesce(sum(s.revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd,
       count(old.rate_to_usd) AS comparable_lines,
       coalesce(sum(s.revenue_usd::DECIMAL(28, 4)) FILTER (old.rate_to_usd IS NOT NULL), 0)::DOUBLE AS comparable_usd,
       coalesce(sum(unit_price_local * quantity * old.rate_to_usd), 0) AS constant_usd
FROM valid_sales s
ASOF LEFT JOIN clean_rates old ON old.currency = s.currency AND date_key - 365 >= old.rate_date
WHERE s.revenue_usd IS NOT NULL
GROUP BY ALL
