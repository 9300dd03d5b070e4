-- uses: fato_sales, first_order_rows
WITH loads AS (
    SELECT order_id, if(order_purchase_timestamp < '2023-10-01', 1, 2) AS load_no
    FROM first_order_rows
)
SELECT row_number() OVER (ORDER BY load_no, f.sales_id) AS sales_id, load_no, f.* EXCLUDE (sales_id)
FROM fato_sales f
JOIN loads USING (order_id)
