-- Documents, products, mean rating and mean discount per top-level category.
SELECT category_list[1] AS category, count(*) AS docs,
       count(DISTINCT product_id_indexed) AS products,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       avg(CAST(discount_percentage AS DOUBLE)) AS avg_discount
FROM catalog_docs
WHERE category_list IS NOT NULL AND len(category_list) > 0
GROUP BY 1
