SELECT kpi, value
FROM (
    SELECT coalesce(sum(net_amount), 0)::DOUBLE AS "Total Revenue",
           count(DISTINCT sale_id)::DOUBLE AS "Total Orders",
           coalesce(sum(quantity), 0)::DOUBLE AS "Total Quantity Sold",
           sum(net_amount) / count(DISTINCT sale_id) AS "AOV",
           coalesce(sum(gross_profit), 0)::DOUBLE AS "Gross Profit",
           sum(gross_profit) / nullif(sum(net_amount), 0) AS "Profit Margin"
    FROM sales_wide
) UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(*)))
