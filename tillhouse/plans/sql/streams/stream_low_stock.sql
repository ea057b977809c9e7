SELECT product_id, country, stock_quantity, loaded_at::DATE AS counted_on,
       if(stock_quantity = 0, 'out_of_stock', 'low_stock') AS alert
FROM stg_stock
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY product_id, country ORDER BY loaded_at DESC, row_id DESC) = 1
    AND stock_quantity < 10
