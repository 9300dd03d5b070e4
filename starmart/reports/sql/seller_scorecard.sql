-- uses: last_order_rows, distinct_reviews
WITH volumes AS (
    SELECT
        seller_id,
        count(*) AS units,
        count(DISTINCT order_id) AS orders,
        coalesce(sum(price), 0)::DECIMAL(20, 2) AS product_revenue,
        count(*) FILTER (shipping_limit_date < order_delivered_carrier_date) AS late_units
    FROM shop_order_items
    LEFT JOIN last_order_rows USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM shop_order_items)
    JOIN distinct_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT * FROM volumes LEFT JOIN scores USING (seller_id)
