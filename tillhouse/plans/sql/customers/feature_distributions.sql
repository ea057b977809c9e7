SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.95) AS p95,
       max(x) AS max_value,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness,
       count(x) >= 3 AND min(x) < max(x) AND abs(skewness(x)) > 1.5 AS is_skewed
FROM feature_values
GROUP BY feature
