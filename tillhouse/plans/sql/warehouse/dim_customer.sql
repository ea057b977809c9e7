SELECT row_number() OVER (ORDER BY row_id) AS customer_key, customer_id, geography_key, age_range, signup_date,
       strftime(signup_date, '%Y%m%d')::INT AS signup_date_key,
       DATE '1900-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current
FROM (SELECT * FROM stg_customers WHERE is_valid QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1)
JOIN dim_geography USING (country)
