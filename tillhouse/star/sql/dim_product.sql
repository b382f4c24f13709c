-- Products in the order of their ids, with their category and its parent.
SELECT rank() OVER (ORDER BY product_id)::INT AS product_key, product_id, sku, product.name, own.name AS category,
       (SELECT above.name FROM product_category above WHERE above.category_id = own.parent_id) AS family, list_price
FROM product LEFT JOIN product_category own USING (category_id)
