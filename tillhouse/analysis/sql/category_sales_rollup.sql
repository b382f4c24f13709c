-- Each category with everything below it.
-- uses: sold_lines
WITH RECURSIVE subtrees (top, category_id) AS (
    SELECT category_id, category_id FROM product_category
    UNION
    SELECT top, child.category_id FROM subtrees JOIN product_category child ON child.parent_id = subtrees.category_id
),
sales AS (
    SELECT top, sum(quantity) AS units, sum(line_total) AS amount
    FROM subtrees JOIN sold_lines USING (category_id) GROUP BY top
)
SELECT own.category_id, name,
       (SELECT count(*) FROM subtrees WHERE top = own.category_id) AS categories,
       (SELECT count(*) - 1 FROM subtrees WHERE category_id = own.category_id) AS ancestors,
       (SELECT count(*) FROM subtrees JOIN product USING (category_id) WHERE top = own.category_id) AS products,
       ifnull(units, 0)::BIGINT AS units, ifnull(amount, 0)::DECIMAL(22, 2) AS sales_line_amount
FROM product_category own LEFT JOIN sales ON sales.top = own.category_id
