-- Raw rows matching the spot check exactly.
SELECT * FROM listing_rows
WHERE discount_percentage = '49%' AND rating_count = '7,429'
