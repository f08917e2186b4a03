-- Each distinct rating text and its digits-and-dots float.
SELECT DISTINCT rating AS raw,
       TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) AS value
FROM listing_rows
