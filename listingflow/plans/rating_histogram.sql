-- Documents per rating rounded half up to one decimal.
SELECT round(CAST(rating AS DOUBLE), 1) AS rating_bucket, count(*) AS docs
FROM catalog_docs
GROUP BY 1
