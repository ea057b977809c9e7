SELECT full_date, product_id, product_name, country, coalesce(sold, 0) AS sold_qty, coalesce(held, 0) AS stock_qty
FROM (SELECT full_date, product_key, country, sum(quantity)::BIGINT AS sold FROM sales_wide GROUP BY ALL)
FULL JOIN (
    SELECT full_date, product_key, country, max(stock_quantity) AS held
    FROM fact_inventory JOIN dim_date ON snapshot_date_key = date_key JOIN dim_geography USING (geography_key)
    GROUP BY ALL
) USING (full_date, product_key, country)
JOIN dim_product USING (product_key)
