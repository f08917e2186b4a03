-- The stored collection under the curated schema: _id dropped, links null.
SELECT product_name, discounted_price, actual_price, discount_percentage, rating, rating_count,
       about_product, user_name, review_title, review_content,
       CAST(NULL AS VARCHAR) AS img_link, CAST(NULL AS VARCHAR) AS product_link,
       product_id_indexed, user_id_indexed, review_id_indexed, category_list
FROM catalog_docs
