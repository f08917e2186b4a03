-- Each distinct price text (discounted or actual) and its digits-and-dots float.
SELECT DISTINCT raw, TRY_CAST(regexp_replace(raw, '[^0-9.]', '', 'g') AS FLOAT) AS value
FROM (SELECT discounted_price AS raw FROM listing_rows
      UNION ALL SELECT actual_price AS raw FROM listing_rows)
