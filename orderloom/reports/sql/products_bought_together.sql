WITH items AS (
    SELECT DISTINCT order_id, product_id FROM sql_order_details WHERE quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, a.orders AS orders_a,
       b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / a.orders / b.orders AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
