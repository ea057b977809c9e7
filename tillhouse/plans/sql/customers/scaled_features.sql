SELECT customer_id,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS z_recency,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS z_frequency,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS z_monetary
FROM (SELECT customer_id, recency_days AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM customer_features)
