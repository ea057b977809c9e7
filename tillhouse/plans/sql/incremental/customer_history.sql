WITH daily AS (
    SELECT *, loaded_at::DATE AS load_day FROM stg_customers WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_day ORDER BY loaded_at DESC, row_id DESC) = 1
), openings AS (
    SELECT * REPLACE (first(signup_date) OVER (PARTITION BY customer_id ORDER BY load_day DESC) AS signup_date)
    FROM daily
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY load_day)
    QUALIFY row_number() OVER in_order = 1
         OR country IS DISTINCT FROM lag(country) OVER in_order
         OR age_range IS DISTINCT FROM lag(age_range) OVER in_order
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version, country, age_range, signup_date,
       if(version = 1, DATE '1900-01-01', load_day) AS effective_from,
       coalesce(lead(load_day) OVER in_order - 1, DATE '9999-12-31') AS effective_to,
       effective_to = DATE '9999-12-31' AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY load_day)
