SELECT frequency, count(*) AS customers FROM customer_features GROUP BY ALL
