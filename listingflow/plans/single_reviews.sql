-- One row per product, review and reviewer of bundled listing rows.
WITH matched AS (
  SELECT product_id, string_split(review_id, ',') AS reviews, string_split(user_id, ',') AS users,
         string_split(user_name, ',') AS names
  FROM listing_rows
  WHERE len(string_split(review_id, ',')) = len(string_split(user_id, ','))
), single AS (
  SELECT product_id, reviews[i] AS review_id, users[i] AS user_id,
         CASE WHEN len(names) = len(reviews) THEN names[i] END AS user_name
  FROM (SELECT *, unnest(range(1, len(reviews) + 1)) AS i FROM matched)
)
SELECT product_id, review_id, user_id, min(user_name) AS user_name
FROM single
WHERE review_id <> '' AND user_id <> ''
GROUP BY ALL
