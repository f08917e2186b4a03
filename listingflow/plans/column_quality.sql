-- Nulls, blanks and unparseable values per raw listing column.
SELECT 'product_name' AS column, count(*) AS rows,
       count(*) FILTER (WHERE product_name IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(product_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'discounted_price' AS column, count(*) AS rows,
       count(*) FILTER (WHERE discounted_price IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(discounted_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE discounted_price IS NOT NULL AND TRY_CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS FLOAT) IS NULL) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'actual_price' AS column, count(*) AS rows,
       count(*) FILTER (WHERE actual_price IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(actual_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE actual_price IS NOT NULL AND TRY_CAST(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS FLOAT) IS NULL) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'discount_percentage' AS column, count(*) AS rows,
       count(*) FILTER (WHERE discount_percentage IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(discount_percentage, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE discount_percentage IS NOT NULL AND TRY_CAST(regexp_replace(discount_percentage, '[^0-9.]', '', 'g') AS FLOAT) IS NULL) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'rating' AS column, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(rating, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE rating IS NOT NULL AND TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) IS NULL) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'rating_count' AS column, count(*) AS rows,
       count(*) FILTER (WHERE rating_count IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(rating_count, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE rating_count IS NOT NULL AND TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) IS NULL) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'about_product' AS column, count(*) AS rows,
       count(*) FILTER (WHERE about_product IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(about_product, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'user_name' AS column, count(*) AS rows,
       count(*) FILTER (WHERE user_name IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(user_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'review_title' AS column, count(*) AS rows,
       count(*) FILTER (WHERE review_title IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(review_title, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'review_content' AS column, count(*) AS rows,
       count(*) FILTER (WHERE review_content IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(review_content, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'img_link' AS column, count(*) AS rows,
       count(*) FILTER (WHERE img_link IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(img_link, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'product_link' AS column, count(*) AS rows,
       count(*) FILTER (WHERE product_link IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(product_link, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'product_id' AS column, count(*) AS rows,
       count(*) FILTER (WHERE product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(product_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'user_id' AS column, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(user_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'review_id' AS column, count(*) AS rows,
       count(*) FILTER (WHERE review_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(review_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
UNION ALL
SELECT 'category' AS column, count(*) AS rows,
       count(*) FILTER (WHERE category IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(category, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       CAST(0 AS BIGINT) AS unparseable
FROM listing_rows
