SELECT s.*, coalesce(sum(quantity), 0)::BIGINT AS recent_sold,
       stock_quantity * 30 / sum(quantity) AS coverage_days, stock_quantity < 10 AS is_low_stock
FROM (
    SELECT product_id, country, full_date AS snapshot_date, sum(stock_quantity)::BIGINT AS stock_quantity,
           sum(stock_value_at_cost) AS stock_value_at_cost, sum(stock_value_at_catalog) AS stock_value_at_catalog
    FROM latest_stock GROUP BY ALL
) s
LEFT JOIN (SELECT product_id, country, full_date, quantity FROM sales_wide JOIN dim_product USING (product_key)) w
       ON w.product_id = s.product_id AND w.country = s.country
      AND full_date > snapshot_date - 30 AND full_date <= snapshot_date
GROUP BY s.product_id, s.country, snapshot_date, stock_quantity, stock_value_at_cost, stock_value_at_catalog
