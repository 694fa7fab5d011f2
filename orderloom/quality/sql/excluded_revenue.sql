-- uses: fact_order_line
SELECT date_trunc('month', date_key)::DATE AS month,
       CASE WHEN is_faulty THEN fault_reason WHEN unit_price_local IS NULL THEN 'no price' ELSE 'no rate' END AS reason,
       count(*) AS line_count, count(*) FILTER ((revenue_usd > 0) IS NOT TRUE) AS unvalued_lines,
       coalesce(sum(revenue_usd::DECIMAL(28, 4)) FILTER (revenue_usd > 0), 0)::DOUBLE AS value_usd
FROM fact_order_line
WHERE status IN ('paid', 'shipped') AND (is_faulty OR revenue_usd IS NULL)
GROUP BY ALL
