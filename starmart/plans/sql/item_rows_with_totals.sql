SELECT
    row_pos, order_id, product_id, price, freight_value,
    if(keyed, coalesce(sum(price) OVER line, 0), NULL)::DECIMAL(20, 2) AS price_total,
    if(keyed, coalesce(sum(freight_value) OVER line, 0), NULL)::DECIMAL(20, 2) AS freight_total,
    if(keyed, count(*) OVER line, NULL)::INTEGER AS itens_per_order
FROM (SELECT *, order_id IS NOT NULL AND product_id IS NOT NULL AS keyed FROM shop_order_items)
WINDOW line AS (PARTITION BY order_id, product_id)
