-- Online orders that no session of their customer contains.
SELECT DISTINCT 'order_within_session' AS rule, order_id AS offender_id, customer_id, order_date
FROM sales_order placed
ANTI JOIN web_session visit
    ON visit.customer_id = placed.customer_id AND order_date BETWEEN started_at AND ifnull(ended_at, order_date)
WHERE channel_id = 1
