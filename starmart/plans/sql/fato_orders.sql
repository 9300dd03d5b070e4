-- uses: fato_sales
SELECT DISTINCT
    order_id, customer_id, review_id, product_id,
    (SELECT max(payment_installments) FROM shop_payments p WHERE p.order_id = f.order_id)
        AS payment_installments,
    price_total, freight_total, paid_value
FROM fato_sales f
