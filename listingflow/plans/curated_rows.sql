-- Curated review rows of one ingest.
WITH parsed AS (
    SELECT
        product_name,
        TRY_CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS FLOAT) AS discounted_price,
        TRY_CAST(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS FLOAT) AS actual_price,
        TRY_CAST(regexp_replace(discount_percentage, '[^0-9.]', '', 'g') AS FLOAT) AS discount_percentage,
        TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) AS rating,
        TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) AS rating_count,
        about_product, user_name, review_title, review_content,
        string_split(category, '|') AS category_list,
        product_id, user_id, review_id
    FROM listing_rows
),
complete AS (
    SELECT * FROM parsed
    WHERE product_name IS NOT NULL
      AND discounted_price IS NOT NULL AND NOT isnan(discounted_price)
      AND actual_price IS NOT NULL AND NOT isnan(actual_price)
      AND discount_percentage IS NOT NULL AND NOT isnan(discount_percentage)
      AND rating IS NOT NULL AND NOT isnan(rating)
      AND rating_count IS NOT NULL
      AND about_product IS NOT NULL AND user_name IS NOT NULL
      AND review_title IS NOT NULL AND review_content IS NOT NULL
      AND category_list IS NOT NULL
      AND product_id IS NOT NULL AND user_id IS NOT NULL AND review_id IS NOT NULL
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY product_id, actual_price, rating_count, product_name, discounted_price,
                     discount_percentage, rating, about_product, user_name, review_title,
                     review_content, category_list, user_id) AS rn
        FROM complete)
    WHERE rn = 1
),
products AS (
    SELECT product_id AS value, count(*) AS rows,
           CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS INTEGER) AS code
    FROM kept GROUP BY product_id
),
users AS (
    SELECT user_id AS value, count(*) AS rows,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS code
    FROM kept GROUP BY user_id
),
reviews AS (
    SELECT review_id AS value, CAST(1 AS BIGINT) AS rows,
           CAST(row_number() OVER (ORDER BY review_id) - 1 AS INTEGER) AS code
    FROM kept
),
curated AS (
    SELECT k.product_name, k.discounted_price, k.actual_price, k.discount_percentage, k.rating,
           k.rating_count, k.about_product, k.user_name, k.review_title, k.review_content,
           CAST(NULL AS VARCHAR) AS img_link, CAST(NULL AS VARCHAR) AS product_link,
           p.code AS product_id_indexed, u.code AS user_id_indexed, r.code AS review_id_indexed,
           k.category_list,
           k.product_id, k.user_id, k.review_id
    FROM kept k
    JOIN products p ON k.product_id = p.value
    JOIN users u ON k.user_id = u.value
    JOIN reviews r ON k.review_id = r.value
)
SELECT product_name, discounted_price, actual_price, discount_percentage, rating, rating_count,
       about_product, user_name, review_title, review_content, img_link, product_link,
       product_id_indexed, user_id_indexed, review_id_indexed, category_list
FROM curated
