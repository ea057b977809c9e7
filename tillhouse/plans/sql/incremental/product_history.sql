WITH daily AS (
    SELECT *, loaded_at::DATE AS load_day FROM stg_products WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY product_id, load_day ORDER BY loaded_at DESC, row_id DESC) = 1
), openings AS (
    SELECT * FROM daily
    WINDOW in_order AS (PARTITION BY product_id ORDER BY load_day)
    QUALIFY row_number() OVER in_order = 1
         OR catalog_price IS DISTINCT FROM lag(catalog_price) OVER in_order
         OR cost_price IS DISTINCT FROM lag(cost_price) OVER in_order
         OR category IS DISTINCT FROM lag(category) OVER in_order
), latest AS (
    SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_day DESC) = 1
)
SELECT product_id, (row_number() OVER in_order)::INT AS version,
       l.product_name, o.category, l.brand, l.color, l.size, l.gender, o.catalog_price, o.cost_price,
       if(version = 1, DATE '1900-01-01', o.load_day) AS effective_from,
       coalesce(lead(o.load_day) OVER in_order - 1, DATE '9999-12-31') AS effective_to,
       effective_to = DATE '9999-12-31' AS is_current
FROM openings o JOIN latest l USING (product_id)
WINDOW in_order AS (PARTITION BY product_id ORDER BY o.load_day)
