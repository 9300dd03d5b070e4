-- uses: fato_sales
SELECT DISTINCT
    order_id, product_id, customer_id, review_id AS id_review, price, freight_value,
    itens_per_order, avg(review_score) OVER (PARTITION BY product_id) AS mean_product_score
FROM fato_sales
