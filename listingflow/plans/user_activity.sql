-- Documents, distinct products and mean rating per reviewer code.
SELECT user_id_indexed, count(*) AS docs,
       count(DISTINCT product_id_indexed) AS products,
       avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM catalog_docs
WHERE user_id_indexed IS NOT NULL
GROUP BY user_id_indexed
