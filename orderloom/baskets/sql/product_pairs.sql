-- uses: basket_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY prod_id) AS orders FROM basket_members)
SELECT a.prod_id AS product_a, b.prod_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, pair_orders / a.orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.prod_id < b.prod_id
GROUP BY a.prod_id, b.prod_id, a.orders, b.orders
HAVING pair_orders >= 3
