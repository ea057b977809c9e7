WITH measures AS (
    SELECT stock_quantity, stock_value_at_cost, stock_value_at_catalog FROM (SELECT 1) LEFT JOIN latest_stock ON true
)
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT COLUMNS(*)::DOUBLE FROM measures) UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
GROUP BY ALL
