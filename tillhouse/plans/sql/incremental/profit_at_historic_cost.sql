SELECT strftime(full_date, '%Y-%m') AS year_month, p.category, c.country, count(*) AS line_items,
       sum(net_amount) AS revenue, sum(quantity * p.cost_price) AS historic_cost,
       revenue - historic_cost AS historic_profit, historic_profit - sum(gross_profit) AS profit_change
FROM sales_wide w
JOIN dim_product d USING (product_key)
JOIN product_history p ON p.product_id = d.product_id AND full_date BETWEEN p.effective_from AND p.effective_to
JOIN customer_history c ON c.customer_id = w.customer_id AND full_date BETWEEN c.effective_from AND c.effective_to
GROUP BY 1, 2, 3
