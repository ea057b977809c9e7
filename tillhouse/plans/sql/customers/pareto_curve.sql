SELECT *, coalesce(position = min(position) FILTER (cum_revenue_pct >= 80) OVER (), false) AS is_cutoff
FROM (
    SELECT customer_id, row_number() OVER by_spend AS position, monetary, sum(monetary) OVER by_spend AS cum_revenue,
           100 * cum_revenue / nullif(sum(monetary) OVER (), 0) AS cum_revenue_pct,
           100 * position / count(*) OVER () AS cum_customer_pct
    FROM customer_features
    WINDOW by_spend AS (ORDER BY monetary DESC, customer_id)
)
