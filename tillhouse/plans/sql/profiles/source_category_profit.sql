SELECT category, count(*) AS line_items, sum(quantity * original_price) AS gross_amount, sum(item_total) AS net_amount,
       sum(quantity * original_price - item_total) AS discount_amount, sum(quantity * cost_price) AS cost_amount,
       sum(item_total - quantity * cost_price) AS gross_profit
FROM stg_salesitems
LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
