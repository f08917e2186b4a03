-- Serving rows after publishing the stored documents in _id order and consuming them:
-- per review code, each column's last non-null value in _id order, priced by the stub
-- model from the last document's inputs.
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
)
SELECT l.product_name, l.discounted_price, l.actual_price, l.discount_percentage, l.rating, l.rating_count,
       l.about_product, l.user_name, l.review_title, l.review_content,
       CAST(NULL AS VARCHAR) AS img_link, CAST(NULL AS VARCHAR) AS product_link,
       l.product_id_indexed, l.user_id_indexed, l.review_id_indexed, l.category_list, p.optimized_price
FROM latest l JOIN priced p ON p._id = l.last_id
