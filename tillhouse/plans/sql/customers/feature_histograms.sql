WITH ranges AS (
    SELECT feature, arg_min(top, x) AS low_top, arg_min(bottom, x) AS low_bottom,
           arg_max(top, x) AS high_top, arg_max(bottom, x) AS high_bottom, min(x) = max(x) AS is_flat,
           min(x) - if(is_flat, 0.5, 0) AS low, max(x) + if(is_flat, 0.5, 0) AS high
    FROM feature_values WHERE x IS NOT NULL GROUP BY feature
), placed AS (
    SELECT feature, customer_id,
           1 + if(is_flat, 15, least(29, (30 * (top * low_bottom - low_top * bottom) * high_bottom)
                                         // (bottom * (high_top * low_bottom - low_top * high_bottom)))) AS bin
    FROM feature_values JOIN ranges USING (feature)
)
SELECT feature, bin::INT AS bin_number, low + (high - low) * (bin - 1) / 30 AS bin_start,
       low + (high - low) * bin / 30 AS bin_end, count(customer_id) AS customers
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges)
LEFT JOIN placed USING (feature, bin)
GROUP BY ALL
