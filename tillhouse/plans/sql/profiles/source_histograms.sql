WITH measured AS (
    SELECT column_name AS measure, value FROM outlier_values WHERE column_name = 'gross_margin'
    UNION ALL SELECT 'amount_diff', amount_diff FROM order_reconciliation WHERE amount_diff IS NOT NULL
), bins AS (
    SELECT measure, n::INT AS bin_number, low + (high - low) * (n - 1) / 30 AS bin_start,
           low + (high - low) * n / 30 AS bin_end
    FROM (
        SELECT measure, if(min(value) = max(value), 0.5, 0) AS widening,
               min(value) - widening AS low, max(value) + widening AS high, unnest(range(1, 31)) AS n
        FROM measured GROUP BY measure
    )
)
-- The allowance puts a value that lies exactly on an edge in the bin that starts there.
SELECT bins.*, count(value) AS row_count
FROM bins
LEFT JOIN measured ON measured.measure = bins.measure
                  AND value >= bin_start - 1e-11 AND (value < bin_end - 1e-11 OR bin_number = 30)
GROUP BY ALL
