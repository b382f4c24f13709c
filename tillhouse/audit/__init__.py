"""Source data audit: 74 data quality rules covering integrity, amounts, the order lifecycle and timing.

Each rule set returns its violations, with ``rule`` and ``offender_id`` as the first columns. Each defect is reported
by a single rule: an orphan row fails its foreign key check and passes the rules that depend on the missing parent.

Row-level rules run on the raw rows and deduplicate only the small set of resulting violations, which avoids
shuffling a full table.
"""
