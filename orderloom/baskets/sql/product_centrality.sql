-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT src, dst, pair_orders / sum(pair_orders) OVER (PARTITION BY src) AS share, count(DISTINCT src) OVER () AS n
    FROM (SELECT unnest([product_a, product_b]) AS src, unnest([product_b, product_a]) AS dst, pair_orders
          FROM product_pairs)
), scores(step, product_id, neighbours, score) AS (
    SELECT 0, src, count(*), 1 / n FROM links GROUP BY src, n
    UNION ALL
    SELECT step + 1, dst, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON src = product_id
    WHERE step < 20
    GROUP BY step, dst, n
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
