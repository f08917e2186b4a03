-- Documents, distinct reviews and users, mean rating and price range per product.
SELECT product_id_indexed, count(*) AS docs,
       count(DISTINCT review_id_indexed) AS reviews,
       count(DISTINCT user_id_indexed) AS users,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       min(actual_price) AS min_price, max(actual_price) AS max_price
FROM catalog_docs
GROUP BY product_id_indexed
