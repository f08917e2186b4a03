-- Each distinct discount text and its digits-and-dots float.
SELECT DISTINCT discount_percentage AS raw,
       TRY_CAST(regexp_replace(discount_percentage, '[^0-9.]', '', 'g') AS FLOAT) AS value
FROM listing_rows
