SELECT * FROM customers_mart
