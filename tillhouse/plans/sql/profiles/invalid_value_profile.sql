WITH checked AS (
    SELECT child AS table_name, id_column || ' not in ' || parent AS rule_name, NOT is_matched AS fires,
           id::VARCHAR AS example, row_id
    FROM feed_links
    UNION ALL
    SELECT table_name, rule_name, fires, example, row_id
    FROM source_overview LEFT JOIN staged_rows ON feed = table_name, LATERAL (VALUES
        ('customers', 'customer_id null', customer_id IS NULL, customer_id::VARCHAR),
        ('customers', 'signup_date invalid', signup_date IS NULL, customer_id::VARCHAR),
        ('customers', 'country null', country IS NULL, customer_id::VARCHAR),
        ('products', 'catalog_price <= 0', catalog_price <= 0, catalog_price::VARCHAR),
        ('products', 'cost_price < 0', cost_price < 0, cost_price::VARCHAR),
        ('products', 'cost_price > catalog_price', cost_price > catalog_price, product_id::VARCHAR),
        ('sales', 'total_amount < 0', total_amount < 0, total_amount::VARCHAR),
        ('salesitems', 'quantity <= 0', quantity <= 0, quantity::VARCHAR),
        ('salesitems', 'item_total != quantity * unit_price', abs(item_total - quantity * unit_price) > 0.01, item_id::VARCHAR),
        ('stock', 'stock_quantity < 0', stock_quantity < 0, stock_quantity::VARCHAR),
        ('campaigns', 'start_date > end_date', start_date > end_date, campaign_id::VARCHAR),
        ('campaigns', 'channel not in channel dimension', channel IS NULL, campaign_id::VARCHAR)
    ) rules(applies_to, rule_name, fires, example)
    WHERE applies_to = table_name
), per_example AS (
    SELECT table_name, rule_name, if(fires, example, NULL) AS quoted,
           count(*) AS seen, count(*) FILTER (fires AND row_id IS NOT NULL) AS n, min(row_id) AS first_row
    FROM checked GROUP BY ALL
)
SELECT table_name, rule_name, sum(n)::BIGINT AS invalid_count, sum(n) / sum(seen) AS invalid_rate,
       coalesce(array_to_string((list(quoted ORDER BY first_row) FILTER (quoted IS NOT NULL))[:5], ', '), '') AS example_values
FROM per_example
GROUP BY table_name, rule_name
