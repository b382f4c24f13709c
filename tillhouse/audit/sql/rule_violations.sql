-- The violations of all rules.
-- uses: audit_keys, audit_foreign_keys, audit_domains, audit_amounts, audit_fulfilment, audit_order_states
-- uses: audit_payments, audit_shipments, audit_time_bounds, audit_customer_timeline, audit_shared_addresses
-- uses: audit_orders_outside_session, audit_survey_timing
SELECT rule, offender_id FROM audit_keys
UNION ALL SELECT rule, offender_id FROM audit_foreign_keys
UNION ALL SELECT rule, offender_id FROM audit_domains
UNION ALL SELECT rule, offender_id FROM audit_amounts
UNION ALL SELECT rule, offender_id FROM audit_fulfilment
UNION ALL SELECT rule, offender_id FROM audit_order_states
UNION ALL SELECT rule, offender_id FROM audit_payments
UNION ALL SELECT rule, offender_id FROM audit_shipments
UNION ALL SELECT rule, offender_id FROM audit_time_bounds
UNION ALL SELECT rule, offender_id FROM audit_customer_timeline
UNION ALL SELECT rule, offender_id FROM audit_shared_addresses
UNION ALL SELECT rule, offender_id FROM audit_orders_outside_session
UNION ALL SELECT rule, offender_id FROM audit_survey_timing
