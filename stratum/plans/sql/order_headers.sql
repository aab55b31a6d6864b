SELECT * FROM order_headers
