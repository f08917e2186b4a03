-- Parsed listing rows with no missing field, repeats kept.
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
)
SELECT * FROM complete
