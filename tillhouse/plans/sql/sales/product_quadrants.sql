SELECT if(profit_margin IS NULL, 'Low Revenue - Low Margin',
          if(revenue::DOUBLE >= mid_revenue, 'High', 'Low') || ' Revenue - '
              || if(profit_margin >= mid_margin, 'High', 'Low') || ' Margin') AS product_group,
       count(*) AS products, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity)::BIGINT AS quantity
FROM (SELECT *, median(revenue::DOUBLE) OVER () AS mid_revenue, median(profit_margin) OVER () AS mid_margin FROM product_summary)
GROUP BY ALL
