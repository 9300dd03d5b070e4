SELECT DISTINCT
    strftime(order_purchase_timestamp, '%Y%m%d%H')::BIGINT AS id_calendar,
    order_purchase_timestamp::DATE AS date,
    month(order_purchase_timestamp)::INTEGER AS month,
    year(order_purchase_timestamp)::INTEGER AS year,
    hour(order_purchase_timestamp)::INTEGER AS time_hour
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
