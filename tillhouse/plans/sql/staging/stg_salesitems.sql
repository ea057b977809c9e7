SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT *, concat_ws('; ',
        if(item_id IS NULL, 'invalid item_id', NULL),
        if(sale_id IS NULL, 'invalid sale_id', NULL),
        if(product_id IS NULL, 'invalid product_id', NULL),
        if(quantity > 0, NULL, 'quantity <= 0'),
        if(original_price >= 0, NULL, 'original_price < 0'),
        if(unit_price >= 0, NULL, 'unit_price < 0'),
        if(discount_applied >= 0, NULL, 'discount_applied < 0'),
        if(discount_percent IS NULL, 'invalid discount_percent', NULL),
        if(is_discounted IS NULL, 'invalid discounted', NULL),
        if(item_total >= 0, NULL, 'item_total < 0'),
        if(sale_date IS NULL, 'invalid sale_date', NULL)) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_integer FROM field_readings WHERE field = r.item_id) AS item_id,
               (SELECT as_integer FROM field_readings WHERE field = r.sale_id) AS sale_id,
               (SELECT as_integer FROM field_readings WHERE field = r.product_id) AS product_id,
               (SELECT as_integer FROM field_readings WHERE field = r.quantity) AS quantity,
               (SELECT as_price FROM field_readings WHERE field = r.original_price) AS original_price,
               (SELECT as_price FROM field_readings WHERE field = r.unit_price) AS unit_price,
               (SELECT as_amount FROM field_readings WHERE field = r.discount_applied) AS discount_applied,
               (SELECT as_percent FROM field_readings WHERE field = r.discount_percent) AS discount_percent,
               (SELECT as_flag FROM field_readings WHERE field = r.discounted) AS is_discounted,
               (SELECT as_amount FROM field_readings WHERE field = r.item_total) AS item_total,
               (SELECT as_date FROM field_readings WHERE field = r.sale_date) AS sale_date,
               (SELECT as_text FROM field_readings WHERE field = r.channel) AS channel,
               (SELECT as_text FROM field_readings WHERE field = r.channel_campaigns) AS channel_campaigns,
               source_file, loaded_at, batch_id
        FROM raw_salesitems r
    )
)
