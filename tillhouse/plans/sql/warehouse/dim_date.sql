WITH known AS (
    SELECT unnest([signup_date, sale_date, start_date, end_date, if(feed = 'stock', loaded_at::DATE, NULL)]) AS d
    FROM staged_rows
    UNION SELECT DATE '2025-01-01'
), calendar AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM known
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       day(d)::INT AS day_of_month, week(d)::INT AS week_of_year, month(d)::INT AS month_number,
       monthname(d) AS month_name, quarter(d)::INT AS quarter_number, year(d)::INT AS year_number,
       isodow(d) >= 6 AS is_weekend
FROM calendar
