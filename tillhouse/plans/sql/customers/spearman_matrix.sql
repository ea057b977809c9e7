WITH ranked AS (
    SELECT coalesce(customer_id, 0) AS customer, feature,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM feature_values
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.place) < max(a.place) AND min(b.place) < max(b.place), corr(a.place, b.place), NULL) AS rho
FROM ranked a JOIN ranked b USING (customer)
GROUP BY ALL
