-- The four price-model inputs per document, 0.0 for a null or NaN value.
SELECT _id,
       [CASE WHEN isnan(CAST(actual_price AS DOUBLE)) THEN 0.0 ELSE coalesce(CAST(actual_price AS DOUBLE), 0.0) END,
        CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN 0.0 ELSE coalesce(CAST(rating AS DOUBLE), 0.0) END,
        coalesce(CAST(rating_count AS DOUBLE), 0.0),
        CASE WHEN isnan(CAST(discount_percentage AS DOUBLE)) THEN 0.0 ELSE coalesce(CAST(discount_percentage AS DOUBLE), 0.0) END
       ] AS features
FROM catalog_docs
