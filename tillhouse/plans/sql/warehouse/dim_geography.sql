SELECT row_number() OVER (ORDER BY country) AS geography_key, country, 'Europe' AS region
FROM (SELECT DISTINCT country FROM staged_rows WHERE country IS NOT NULL)
