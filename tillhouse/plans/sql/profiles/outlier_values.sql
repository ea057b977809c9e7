-- The non-null values of the ten measures that are checked for outliers.
SELECT 'salesitems' AS table_name, column_name, value
FROM (
    SELECT COLUMNS(['quantity', 'original_price', 'unit_price', 'item_total', 'discount_applied', 'discount_percent'])::DOUBLE,
           (item_total - quantity * cost_price)::DOUBLE AS gross_profit, gross_profit / nullif(item_total, 0) AS gross_margin
    FROM stg_salesitems LEFT JOIN dim_product USING (product_id)
) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'sales', 'total_amount', total_amount FROM stg_sales WHERE total_amount IS NOT NULL
UNION ALL SELECT 'stock', 'stock_quantity', stock_quantity FROM stg_stock WHERE stock_quantity IS NOT NULL
