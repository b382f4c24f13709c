-- The orders that are not loaded.
-- uses: order_verdicts
SELECT order_id, reason, order_date, status, total_amount FROM order_verdicts WHERE reason IS NOT NULL
