WITH items AS (
    SELECT DISTINCT sale_id, product_id FROM fact_sales JOIN dim_product USING (product_key)
), totals AS (
    SELECT product_id, count(*) AS orders FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.product_id,
       row_number() OVER (PARTITION BY p.product_id ORDER BY shared_orders DESC, other.orders, partner_id)::INT AS position,
       partner_id, own.orders AS product_orders, other.orders AS partner_orders, shared_orders,
       shared_orders / own.orders AS confidence,
       confidence / (other.orders / (SELECT count(DISTINCT sale_id) FROM items)) AS lift
FROM pairs p
JOIN totals own ON own.product_id = p.product_id
JOIN totals other ON other.product_id = partner_id
QUALIFY position <= 10
