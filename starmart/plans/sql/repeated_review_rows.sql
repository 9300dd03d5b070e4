SELECT *, count(*) OVER (PARTITION BY review_id) AS occurrences
FROM shop_reviews
QUALIFY occurrences > 1
