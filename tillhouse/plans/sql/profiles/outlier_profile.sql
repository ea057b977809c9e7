WITH spread AS (
    SELECT table_name, column_name, count(*) AS value_count, min(value) AS min_value, quantile_cont(value, 0.01) AS p01,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, avg(value) AS mean_value,
           quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
    FROM outlier_values GROUP BY ALL
)
SELECT *, outlier_count / value_count AS outlier_rate
FROM (
    -- The allowance keeps a value that lies exactly on a fence inside it, despite binary fractions.
    SELECT spread.*, count(*) FILTER (greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-11) AS outlier_count
    FROM spread JOIN outlier_values USING (table_name, column_name)
    GROUP BY ALL
)
