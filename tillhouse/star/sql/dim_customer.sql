-- Customers in the order of their ids, and the anonymous one.
-- uses: distinct_orders
WITH destinations_used AS (
    SELECT customer_id, province_id, count(*) AS times, max(order_date) AS last_used
    FROM distinct_orders JOIN address ON address_id = shipping_address_id ANTI JOIN store USING (address_id)
    GROUP BY ALL
),
favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, province_id
    FROM destinations_used
    ORDER BY customer_id, times DESC, last_used DESC, province_id NULLS LAST
)
SELECT rank() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       concat(first_name, ' ', last_name) AS full_name,
       coalesce(MAP {'A': 'Activo', 'I': 'Inactivo'}[status], 'Desconocido') AS status,
       created_at::DATE AS created_date, left(created_at::VARCHAR, 7) AS cohort_month, name AS province_name
FROM customer_account LEFT JOIN favourites USING (customer_id) LEFT JOIN province USING (province_id)
UNION ALL BY NAME
SELECT -1 AS customer_key, 'Anónimo' AS full_name, 'Desconocido' AS status
