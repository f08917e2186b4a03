-- The 20 serving rows with the smallest review codes.
SELECT review_id_indexed, product_id_indexed, user_id_indexed, rating
FROM serving_docs
ORDER BY review_id_indexed
LIMIT 20
