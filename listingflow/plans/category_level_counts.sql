-- Documents per category name at each level of the path.
SELECT CAST(level AS INTEGER) AS level, name, count(*) AS docs
FROM (SELECT unnest(generate_series(1, len(category_list))) AS level,
             unnest(category_list) AS name
      FROM catalog_docs
      WHERE category_list IS NOT NULL AND len(category_list) > 0)
GROUP BY 1, 2
