-- Each stocked product with its side of the median stock and the median turnover.
SELECT *, if(t.inventory_turnover IS NULL, 'Low Stock - Low Turnover',
             if(stock_quantity >= median(stock_quantity) OVER (), 'High', 'Low') || ' Stock - '
                 || if(t.inventory_turnover >= median(t.inventory_turnover) OVER (), 'High', 'Low') || ' Turnover')
              AS inventory_group
FROM inventory_turnover t
