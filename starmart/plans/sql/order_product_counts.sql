-- uses: item_rows_with_totals
SELECT DISTINCT order_id, product_id, itens_per_order FROM item_rows_with_totals
