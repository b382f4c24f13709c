-- Every account that each account reaches through shared emails and addresses.
-- uses: address_users
WITH RECURSIVE marks (customer_id, mark) AS (
    SELECT customer_id, 'email ' || email FROM customer_account WHERE email <> ''
    UNION ALL
    SELECT customer_id, 'address ' || address_id FROM address_users SEMI JOIN customer_account USING (customer_id)
),
links AS (SELECT DISTINCT one.customer_id, other.customer_id AS peer FROM marks one JOIN marks other USING (mark)),
reached (customer_id, peer) AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.peer FROM reached JOIN links ON links.customer_id = reached.peer
)
SELECT customer_id, min(peer) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL HAVING group_size > 1
