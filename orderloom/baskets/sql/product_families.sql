-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS src, unnest([product_b, product_a]) AS dst
    FROM product_pairs
    WHERE 20 * pair_orders >= greatest(orders_a, orders_b)
), reached(origin, product_id) AS (
    SELECT src, src FROM links
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = product_id WHERE origin < dst
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
