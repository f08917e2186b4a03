-- Raw rows failing the completeness check, with the first failing column.
SELECT * FROM (
    SELECT *,
        CASE
            WHEN product_name IS NULL THEN 'product_name'
            WHEN TRY_CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS FLOAT) IS NULL THEN 'discounted_price'
            WHEN TRY_CAST(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS FLOAT) IS NULL THEN 'actual_price'
            WHEN TRY_CAST(regexp_replace(discount_percentage, '[^0-9.]', '', 'g') AS FLOAT) IS NULL THEN 'discount_percentage'
            WHEN TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) IS NULL THEN 'rating'
            WHEN TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'rating_count'
            WHEN about_product IS NULL THEN 'about_product'
            WHEN user_name IS NULL THEN 'user_name'
            WHEN review_title IS NULL THEN 'review_title'
            WHEN review_content IS NULL THEN 'review_content'
            WHEN product_id IS NULL THEN 'product_id'
            WHEN user_id IS NULL THEN 'user_id'
            WHEN review_id IS NULL THEN 'review_id'
            WHEN category IS NULL THEN 'category'
        END AS reason
    FROM listing_rows)
WHERE reason IS NOT NULL
