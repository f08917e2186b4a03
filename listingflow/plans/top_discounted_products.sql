-- The 20 products with the highest mean discount, ranked.
SELECT product_id_indexed, avg_discount, docs,
       CAST(row_number() OVER (ORDER BY avg_discount DESC, product_id_indexed) AS INTEGER) AS rank
FROM (SELECT product_id_indexed, avg(CAST(discount_percentage AS DOUBLE)) AS avg_discount,
             count(*) AS docs
      FROM catalog_docs
      WHERE discount_percentage IS NOT NULL
      GROUP BY product_id_indexed)
ORDER BY avg_discount DESC, product_id_indexed
LIMIT 20
