-- uses: warehouse_cells
SELECT * FROM warehouse_cells
WHERE CASE
    WHEN column_name = 'customer_state' THEN length(cell) > 5
    WHEN column_name IN ('payments_id', 'payment_installments', 'review_score')
        THEN length(cell) > 10
    WHEN ends_with(column_name, '_id') THEN length(cell) > 33
    WHEN column_name = 'payment_type' AND table_name = 'payments_null' THEN length(cell) > 33
    WHEN column_name IN ('customer_city', 'product_category_name', 'payment_type')
        THEN length(cell) > 50
    WHEN column_name IN (
        'price', 'freight_value', 'price_total', 'freight_total', 'paid_value', 'value_type_payment'
    ) THEN abs(try_cast(cell AS DECIMAL(20, 2))) >= 100000000
END
