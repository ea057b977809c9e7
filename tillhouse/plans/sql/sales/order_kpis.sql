SELECT sum(total_amount) AS revenue, sum(order_count)::BIGINT AS orders, sum(total_amount) / sum(order_count) AS aov
FROM fact_order
