-- Each document scored by the fixed two-tree stub model (missing inputs count as 0).
WITH f AS (
    SELECT _id, actual_price, rating, rating_count, discount_percentage,
           coalesce(CAST(actual_price AS DOUBLE), 0.0) AS a,
           coalesce(CAST(rating AS DOUBLE), 0.0) AS r,
           coalesce(CAST(rating_count AS DOUBLE), 0.0) AS c,
           coalesce(CAST(discount_percentage AS DOUBLE), 0.0) AS d
    FROM catalog_docs
)
SELECT _id, actual_price, rating, rating_count, discount_percentage,
       CAST(((CASE WHEN a > 50000 THEN 70000 WHEN r > 3 THEN 30000 ELSE 20000 END)
           + (CASE WHEN d > 35 THEN 25000 WHEN c > 1000 THEN 50000 ELSE 40000 END)) / 2.0 AS FLOAT)
           AS optimized_price
FROM f
