-- Review codes whose served row differs from the one that publishing the stored documents would leave.
WITH docs AS (
    SELECT * FROM catalog_docs WHERE review_id_indexed IS NOT NULL
),
latest AS (
    SELECT review_id_indexed,
           arg_max(product_name, _id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
           arg_max(discounted_price, _id) FILTER (WHERE discounted_price IS NOT NULL) AS discounted_price,
           arg_max(actual_price, _id) FILTER (WHERE actual_price IS NOT NULL) AS actual_price,
           arg_max(discount_percentage, _id) FILTER (WHERE discount_percentage IS NOT NULL) AS discount_percentage,
           arg_max(rating, _id) FILTER (WHERE rating IS NOT NULL) AS rating,
           arg_max(rating_count, _id) FILTER (WHERE rating_count IS NOT NULL) AS rating_count,
           arg_max(about_product, _id) FILTER (WHERE about_product IS NOT NULL) AS about_product,
           arg_max(user_name, _id) FILTER (WHERE user_name IS NOT NULL) AS user_name,
           arg_max(review_title, _id) FILTER (WHERE review_title IS NOT NULL) AS review_title,
           arg_max(review_content, _id) FILTER (WHERE review_content IS NOT NULL) AS review_content,
           arg_max(product_id_indexed, _id) FILTER (WHERE product_id_indexed IS NOT NULL) AS product_id_indexed,
           arg_max(user_id_indexed, _id) FILTER (WHERE user_id_indexed IS NOT NULL) AS user_id_indexed,
           arg_max(category_list, _id) FILTER (WHERE category_list IS NOT NULL) AS category_list,
           max(_id) AS last_id
    FROM docs
    GROUP BY review_id_indexed
),
priced AS (
    SELECT _id,
           CAST(((CASE WHEN coalesce(CAST(actual_price AS DOUBLE), 0) > 50000 THEN 70000
                       WHEN coalesce(CAST(rating AS DOUBLE), 0) > 3 THEN 30000 ELSE 20000 END)
               + (CASE WHEN coalesce(CAST(discount_percentage AS DOUBLE), 0) > 35 THEN 25000
                       WHEN coalesce(CAST(rating_count AS DOUBLE), 0) > 1000 THEN 50000 ELSE 40000 END)) / 2.0
                AS FLOAT) AS optimized_price
    FROM docs
),
expected AS (
    SELECT l.*, p.optimized_price FROM latest l JOIN priced p ON p._id = l.last_id
),
compared AS (
    SELECT CAST(coalesce(e.review_id_indexed, s.review_id_indexed) AS BIGINT) AS review_id_indexed,
           CASE WHEN s.review_id_indexed IS NULL THEN 'missing'
                WHEN e.review_id_indexed IS NULL THEN 'orphaned' ELSE 'outdated' END AS status,
           list_filter([
               CASE WHEN e.about_product IS NOT NULL AND e.about_product IS DISTINCT FROM s.about_product THEN 'about_product' END,
               CASE WHEN e.actual_price IS NOT NULL AND e.actual_price IS DISTINCT FROM s.actual_price THEN 'actual_price' END,
               CASE WHEN e.category_list IS NOT NULL AND e.category_list IS DISTINCT FROM s.category_list THEN 'category_list' END,
               CASE WHEN e.discount_percentage IS NOT NULL AND e.discount_percentage IS DISTINCT FROM s.discount_percentage THEN 'discount_percentage' END,
               CASE WHEN e.discounted_price IS NOT NULL AND e.discounted_price IS DISTINCT FROM s.discounted_price THEN 'discounted_price' END,
               CASE WHEN e.optimized_price IS NOT NULL AND e.optimized_price IS DISTINCT FROM s.optimized_price THEN 'optimized_price' END,
               CASE WHEN e.product_id_indexed IS NOT NULL AND e.product_id_indexed IS DISTINCT FROM s.product_id_indexed THEN 'product_id_indexed' END,
               CASE WHEN e.product_name IS NOT NULL AND e.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
               CASE WHEN e.rating IS NOT NULL AND e.rating IS DISTINCT FROM s.rating THEN 'rating' END,
               CASE WHEN e.rating_count IS NOT NULL AND e.rating_count IS DISTINCT FROM s.rating_count THEN 'rating_count' END,
               CASE WHEN e.review_content IS NOT NULL AND e.review_content IS DISTINCT FROM s.review_content THEN 'review_content' END,
               CASE WHEN e.review_title IS NOT NULL AND e.review_title IS DISTINCT FROM s.review_title THEN 'review_title' END,
               CASE WHEN e.user_id_indexed IS NOT NULL AND e.user_id_indexed IS DISTINCT FROM s.user_id_indexed THEN 'user_id_indexed' END,
               CASE WHEN e.user_name IS NOT NULL AND e.user_name IS DISTINCT FROM s.user_name THEN 'user_name' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM expected e FULL JOIN serving_docs s ON e.review_id_indexed = s.review_id_indexed
)
SELECT review_id_indexed, status, CASE WHEN status = 'outdated' THEN differing ELSE [] END AS outdated_columns
FROM compared
WHERE status <> 'outdated' OR len(differing) > 0
