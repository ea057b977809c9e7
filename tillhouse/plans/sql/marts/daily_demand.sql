SELECT full_date, day_of_week, day_name, is_weekend, week_of_year, month_number, quarter_number, year_number,
       category, country, channel_name,
       sum(quantity)::BIGINT AS daily_quantity, sum(net_amount) AS daily_revenue,
       sum(discount_amount) AS daily_discount_amount, count(DISTINCT sale_id) AS daily_orders,
       count(*) AS daily_line_items, avg(discount_percent) AS avg_discount_percent,
       max(is_discounted::INT) AS has_discount, max((campaign_key IS NOT NULL)::INT) AS has_campaign
FROM sales_wide
GROUP BY ALL
