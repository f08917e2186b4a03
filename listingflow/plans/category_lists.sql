-- Each distinct category path and its segments, empty ones kept.
SELECT DISTINCT category, string_split(category, '|') AS category_list
FROM listing_rows
