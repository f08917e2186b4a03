-- List price against predicted price per product in the serving table.
SELECT product_id_indexed, count(*) AS docs,
       count(*) FILTER (WHERE actual_price IS NOT NULL AND optimized_price IS NOT NULL) AS priced,
       avg(CAST(actual_price AS DOUBLE)) FILTER (WHERE actual_price IS NOT NULL AND optimized_price IS NOT NULL) AS avg_actual,
       avg(CAST(optimized_price AS DOUBLE)) FILTER (WHERE actual_price IS NOT NULL AND optimized_price IS NOT NULL) AS avg_optimized,
       avg(CAST(actual_price AS DOUBLE) - CAST(optimized_price AS DOUBLE)) FILTER (WHERE actual_price IS NOT NULL AND optimized_price IS NOT NULL) AS avg_gap
FROM serving_docs
GROUP BY product_id_indexed
