-- Review codes held by two or more documents.
SELECT review_id_indexed, count(*) AS docs,
       count(DISTINCT product_id_indexed) AS products,
       count(DISTINCT user_id_indexed) AS users
FROM catalog_docs
WHERE review_id_indexed IS NOT NULL
GROUP BY review_id_indexed
HAVING count(*) >= 2
