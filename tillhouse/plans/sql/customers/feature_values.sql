-- One row per buyer and numeric feature, with the value also as an exact fraction; nulls if there are no buyers.
SELECT customer_id, feature, numerator::HUGEINT AS top, denominator::HUGEINT AS bottom, top / bottom AS x
FROM (SELECT 1) LEFT JOIN customer_features ON true, LATERAL (VALUES
    ('recency_days', recency_days, 1),
    ('frequency', frequency, 1),
    ('monetary', monetary * 100, 100),
    ('avg_order_value', monetary * 100, frequency * 100),
    ('tenure_days', tenure_days, 1),
    ('discount_usage_pct', (discount_usage_pct * 100)::BIGINT, 100)) features(feature, numerator, denominator)
