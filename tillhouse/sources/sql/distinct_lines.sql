-- Each order line once.
SELECT DISTINCT * FROM sales_order_item
