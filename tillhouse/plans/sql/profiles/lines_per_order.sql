SELECT count(*) AS orders, avg(n) AS mean_value, stddev_samp(n) AS std_dev, min(n) AS min_value,
       quantile_cont(n, 0.25) AS q1, median(n) AS median, quantile_cont(n, 0.75) AS q3, max(n) AS max_value
FROM (SELECT count(*)::DOUBLE AS n FROM stg_salesitems WHERE sale_id IS NOT NULL GROUP BY sale_id)
