SELECT * FROM shop_customers WHERE COLUMNS(*) IS NOT NULL
