-- Every distinct text in the raw tables, read as each kind of field.
WITH texts AS (
    SELECT unnest([customer_id, country, age_range, signup_date]) AS field FROM raw_customers
    UNION SELECT unnest([product_id, product_name, category, brand, color, size, catalog_price, cost_price, gender])
    FROM raw_products
    UNION SELECT unnest([sale_id, channel, discounted, total_amount, sale_date, customer_id, country]) FROM raw_sales
    UNION SELECT unnest([item_id, sale_id, product_id, quantity, original_price, unit_price, discount_applied,
                         discount_percent, discounted, item_total, sale_date, channel, channel_campaigns])
    FROM raw_salesitems
    UNION SELECT unnest([country, product_id, stock_quantity]) FROM raw_stock
    UNION SELECT unnest([campaign_id, campaign_name, start_date, end_date, channel, discount_type, discount_value])
    FROM raw_campaigns
    UNION SELECT unnest([channel, description]) FROM raw_channels
), trimmed AS (
    SELECT field,
           '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$' AS padding,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_shape,
           nullif(regexp_replace(field, padding, '', 'g'), '') AS bare,
           regexp_replace(replace(field, '%', ''), padding, '', 'g') AS unsigned,
           if(regexp_full_match(bare, number_shape), bare, NULL) AS number,
           if(regexp_full_match(unsigned, number_shape), unsigned, NULL) AS percent_number
    FROM texts
)
SELECT field,
       bare AS as_text,
       upper(bare) AS as_upper,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') AS as_title,
       if(try_cast(number AS DECIMAL(38, 18)) % 1 = 0, try_cast(try_cast(number AS DECIMAL(38, 18)) AS BIGINT), NULL)
           AS as_integer,
       try_cast(number AS DECIMAL(12, 2)) AS as_price,
       try_cast(number AS DECIMAL(14, 2)) AS as_amount,
       percent_number,
       (try_cast(percent_number AS DECIMAL(9, 2)) * 0.01)::DECIMAL(9, 4) AS as_percent,
       CASE WHEN lower(bare) IN ('1', 'true', 't', 'yes') THEN true
            WHEN lower(bare) IN ('0', 'false', 'f', 'no') THEN false END AS as_flag,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND bare[:4] BETWEEN '1678' AND '2261' THEN try_cast(bare[:10] AS DATE) END AS as_date
FROM trimmed
