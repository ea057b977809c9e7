SELECT country, coalesce(net, 0) AS revenue, coalesce(headers, 0) AS orders, header_total / headers AS aov,
       coalesce(units, 0)::BIGINT AS quantity_sold, coalesce(gross, 0) AS gross_sales,
       coalesce(gross - net, 0) AS discount_amount, (gross - net) / nullif(gross, 0) AS discount_rate,
       coalesce(profit, 0) AS gross_profit, profit / nullif(net, 0) AS gross_margin,
       coalesce(buyers, 0) AS active_customers, coalesce(signups, 0)::BIGINT AS new_customers,
       coalesce(items, 0) AS products_sold, coalesce(held, 0)::BIGINT AS inventory_quantity,
       coalesce(held_value, 0) AS inventory_value, coalesce(running_low, 0) AS low_stock_products
FROM dim_geography
LEFT JOIN (
    SELECT country, sum(net_amount) AS net, sum(quantity) AS units, sum(gross_amount) AS gross,
           sum(gross_profit) AS profit, count(DISTINCT customer_id) AS buyers, count(DISTINCT product_key) AS items
    FROM sales_wide GROUP BY ALL
) USING (country)
LEFT JOIN (SELECT country, count(*) AS headers, sum(total_amount) AS header_total FROM orders_wide GROUP BY ALL) USING (country)
LEFT JOIN (
    SELECT geography_key, sum(signup_count) AS signups
    FROM fact_customer_activity JOIN dim_customer USING (customer_key) GROUP BY ALL
) USING (geography_key)
LEFT JOIN (
    SELECT country, sum(n) AS held, sum(cost) AS held_value, count(*) FILTER (n < 10) AS running_low
    FROM (SELECT country, product_id, sum(stock_quantity) AS n, sum(stock_value_at_cost) AS cost FROM latest_stock GROUP BY ALL)
    GROUP BY ALL
) USING (country)
