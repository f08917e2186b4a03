-- Products whose description equals another product's, with the group's smallest code and size.
WITH texts AS (
    SELECT product_id_indexed, min(about_product) AS about_product
    FROM catalog_docs
    WHERE about_product IS NOT NULL AND product_id_indexed IS NOT NULL
    GROUP BY product_id_indexed
),
groups AS (
    SELECT about_product, CAST(min(product_id_indexed) AS INTEGER) AS group_id, count(*) AS group_size
    FROM texts GROUP BY about_product HAVING count(*) >= 2
)
SELECT t.product_id_indexed, g.group_id, g.group_size
FROM texts t JOIN groups g USING (about_product)
