-- uses: listed_sales, category_ancestors
SELECT ancestor AS category_name, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       sum(quantity) AS units, coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE AS revenue_usd
FROM (SELECT DISTINCT ancestor, order_line_id, product_id, quantity, revenue_usd
      FROM listed_sales JOIN category_ancestors USING (category_name))
GROUP BY ancestor
