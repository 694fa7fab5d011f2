-- uses: valid_sales
WITH ranked AS (
    SELECT product_id, sum(revenue_usd::DECIMAL(28, 4)) AS revenue,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far, sum(revenue) OVER () AS total
    FROM valid_sales
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT product_id, revenue::DOUBLE AS revenue_usd, row_number() OVER (ORDER BY so_far) AS position,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
