-- Payments that contradict themselves or their order.
WITH paired AS (SELECT * FROM payment JOIN sales_order USING (order_id))
SELECT 'payment_fields' AS rule, payment_id AS offender_id
FROM payment
WHERE CASE WHEN paid_at IS NULL THEN status IN ('PAID', 'REFUNDED') OR transaction_ref <> ''
           ELSE ifnull(status, '') NOT IN ('PAID', 'REFUNDED')
                OR (ifnull(transaction_ref, '') = '' AND method IS DISTINCT FROM 'CASH') END
UNION SELECT 'payment_amount', payment_id FROM paired WHERE amount <> total_amount
UNION SELECT 'method_for_channel', payment_id
FROM paired
WHERE (channel_id = 1 AND ifnull(method, '') NOT IN ('CARD', 'GATEWAY'))
   OR (channel_id = 2 AND ifnull(method, '') NOT IN ('CASH', 'CARD', 'TRANSFER'))
UNION SELECT 'paid_after_order', payment_id FROM paired WHERE paid_at < order_date
UNION SELECT 'store_payment_immediate', payment_id
FROM paired WHERE channel_id = 2 AND paid_at > order_date + INTERVAL 300 SECOND
