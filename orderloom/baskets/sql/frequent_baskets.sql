-- uses: basket_members
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_members
), occurrences(order_id, product_ids) AS (
    SELECT order_id, [prod_id] FROM basket_members
    UNION ALL
    SELECT o.order_id, list_append(product_ids, prod_id)
    FROM occurrences o JOIN basket_members m ON m.order_id = o.order_id AND prod_id > product_ids[-1]
    WHERE len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY product_ids, prod_id) >= (SELECT greatest(5, n / 5000) FROM baskets)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS order_count, count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
