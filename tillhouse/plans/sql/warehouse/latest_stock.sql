-- The stock rows of the latest snapshot with their day, product and country.
SELECT f.*, full_date, p.* EXCLUDE (product_key), country
FROM fact_inventory f
JOIN dim_product p USING (product_key)
JOIN dim_geography USING (geography_key)
JOIN dim_date ON snapshot_date_key = date_key
WHERE snapshot_date_key = (SELECT max(snapshot_date_key) FROM fact_inventory)
