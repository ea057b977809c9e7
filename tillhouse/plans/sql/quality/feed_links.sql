-- Each link between feeds with one row per child row, or with a row of nulls if there are none.
SELECT * FROM (VALUES
    ('sales', 'customers', 'customer_id'), ('salesitems', 'sales', 'sale_id'),
    ('salesitems', 'products', 'product_id'), ('stock', 'products', 'product_id')) links(child, parent, id_column)
LEFT JOIN (
    SELECT 'sales' AS child, 'customers' AS parent, row_id, customer_id AS id,
           EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id) AS is_matched FROM stg_sales c
    UNION ALL SELECT 'salesitems', 'sales', row_id, sale_id,
           EXISTS (SELECT 1 FROM stg_sales p WHERE p.sale_id = c.sale_id) FROM stg_salesitems c
    UNION ALL SELECT 'salesitems', 'products', row_id, product_id,
           EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = c.product_id) FROM stg_salesitems c
    UNION ALL SELECT 'stock', 'products', row_id, product_id,
           EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = c.product_id) FROM stg_stock c
) USING (child, parent)
