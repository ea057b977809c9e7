SELECT 'Revenue from fact_order' AS kpi, sum(total_amount) AS value FROM fact_order
UNION ALL SELECT 'Orders', sum(order_count)::BIGINT FROM fact_order
UNION ALL SELECT 'Revenue from fact_sales', sum(net_amount) FROM fact_sales
UNION ALL SELECT 'Quantity Sold', sum(quantity)::BIGINT FROM fact_sales
UNION ALL SELECT 'Gross Profit', sum(gross_profit) FROM fact_sales
UNION ALL SELECT 'Customers', count(*) FROM dim_customer
UNION ALL SELECT 'Products', count(*) FROM dim_product
UNION ALL SELECT 'Inventory Quantity', sum(stock_quantity)::BIGINT FROM latest_stock
