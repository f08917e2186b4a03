-- Each distinct rating-count text and its digits-only integer.
SELECT DISTINCT rating_count AS raw,
       TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) AS value
FROM listing_rows
