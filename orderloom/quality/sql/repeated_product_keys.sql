-- uses: clean_products, normalize_order_lines
WITH counts AS (
    SELECT prod_id, (SELECT count(*) FROM raw_products r WHERE r.prod_id = p.prod_id) AS raw_rows,
           count(*) AS clean_rows, count(DISTINCT (price, currency)) AS price_count,
           (SELECT count(*) FROM normalize_order_lines l WHERE l.prod_id = p.prod_id) AS order_lines
    FROM clean_products p
    WHERE prod_id IS NOT NULL
    GROUP BY prod_id
)
SELECT *, order_lines * (clean_rows - 1) AS extra_fact_lines FROM counts WHERE clean_rows > 1
