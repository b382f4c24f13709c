-- Addresses with several users.
-- uses: address_users
SELECT 'address_single_owner' AS rule, address_id AS offender_id, count(*) AS customers
FROM address_users GROUP BY address_id HAVING customers > 1
