"""Generate a small, fully synthetic test extract with frequent data quality issues of every kind.

Values are drawn from short lists and timestamps cluster around rule thresholds, so ties, exact boundary values
and halfway rounding cases are common. The data is skewed toward one customer, one address and one order.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from typing import Any

from tests import extracts as rows
from tests.extracts import Row

# Period and campaign boundaries, cutoffs, holidays, store hours, and the DST gap and overlap in New York.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-12-31 23:59:59",
        "2024-02-29 13:00:00",
        "2024-03-10 02:30:00",
        "2024-04-30 13:00:00",
        "2024-05-13 00:00:00",
        "2024-06-06 00:00:00",
        "2024-08-18 23:59:59",
        "2024-10-10 10:00:00",
        "2024-11-03 01:30:00",
        "2024-11-06 21:00:00",
        "2024-12-01 23:59:59",
        "2024-12-24 12:59:59",
        "2025-04-03 23:59:59",
        "2025-05-01 00:00:00",
        "2025-05-14 23:59:59",
        "2025-06-02 23:59:59",
        "2025-07-01 00:00:00",
        "2025-07-02 23:59:59",
        "2025-09-30 23:59:59",
        "2025-10-31 23:59:59",
    )
]
_SECONDS_PER_DAY = 86_400
_OFFSET_SECONDS = [
    0,
    0,
    1,
    -1,
    59,
    180,
    300,
    301,
    -4_320,
    4_320,
    _SECONDS_PER_DAY,
    3 * _SECONDS_PER_DAY,
    3 * _SECONDS_PER_DAY + 1,
    7 * _SECONDS_PER_DAY,
    7 * _SECONDS_PER_DAY + 4_320,
]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.50",
    "0.50",
    "10",
    "100",
    "100.01",
    "100.02",
    "-100",
    "131",
    "44999.99",
    "45000",
    "1250000",
]
_COMMON_STATUSES = ["PAID", "FULFILLED", "FULFILLED", "CANCELLED", "REFUNDED"]
_TEXTS = [
    None,
    "",
    "   ",
    "\t",
    "late",
    "Late",
    " late ",
    'a "quote", a \\ and\na break',
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{PACKAGE}",
]


def generate_dirty_tables(seed: int) -> dict[str, list[Row]]:
    rng = random.Random(seed)

    def pick(*choices: Any) -> Any:
        return rng.choice(choices)

    def maybe_replace(default: Any, *alternatives: Any) -> Any:
        return default if rng.random() < 0.85 else pick(*alternatives)

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=pick(*_OFFSET_SECONDS))

    def pick_timestamp() -> datetime:
        return add_jitter(pick(*_BASE_TIMESTAMPS))

    def pick_skewed_id(ids: list[int]) -> int:
        return ids[0] if rng.random() < 1 / 3 else pick(*ids)

    def add_duplicates(table: list[Row]) -> list[Row]:
        table += rng.sample(table, len(table) // 10) + [table[1]] * 25
        rng.shuffle(table)
        return table

    customer_ids = [2**40, -1, 0, 2**62 + 1, 2**62, *range(100, 180)]
    address_ids = [5_000_000_000, 1, 2, 3, 1000, *range(1001, 1900)]
    address_by_customer = {
        customer_id: pick(*address_ids[5:]) for customer_id in customer_ids
    } | {2**40: address_ids[0], 99: 4444}
    category_parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
        7: 77,
        8: 9,
        9: 10,
        10: 8,
        11: 10,
        12: 12,
    }
    province_names = ["Norte", "Norte", "Álamo", "Desconocida", "", ' Sur, "Viejo"\n']
    tables = {
        "province": [
            rows.province(
                key,
                name=name,
                code=pick("BA", "SF", "ba", ""),
                shipping_tariff=pick("10", "100"),
            )
            for key, name in zip([7, 3, 1, 2, -1, 5], province_names)
        ],
        "product_category": [
            rows.category(key, name=f"c{key % 5}", parent_id=parent_id)
            for key, parent_id in category_parents.items()
        ],
        "product": [
            rows.product(
                key,
                sku=f"s{key % 11}",
                name=pick(*_TEXTS[1:]),
                category_id={13: None, 14: 99}.get(key, pick(*category_parents)),
                list_price=pick(*_AMOUNTS),
                status=maybe_replace("A", "I", "a", None),
            )
            for key in range(14, 0, -1)
        ],
        "store": [
            rows.store(key, address_id=address_id)
            for key, address_id in {4: 1, 2: 1, 3: 999, 1: 2, 5: 3, 6: 1001}.items()
        ],
        "customer_account": [
            rows.customer(
                key,
                email=maybe_replace(
                    f"{key}@example.test",
                    None,
                    "",
                    "x@example.test",
                    "X@example.test",
                    "ñ@example.test",
                ),
                first_name=pick("Ana", " Ana", ""),
                status=pick("A", "A", "I", "i", None),
                created_at=pick_timestamp(),
            )
            for key in customer_ids
        ],
        "address": [
            rows.address(
                key,
                line2=pick(*_TEXTS),
                province_id=maybe_replace(pick(7, 3, 1, 2, -1, 5), None, 77),
                country_code=maybe_replace("AR", "ar", None),
                created_at=maybe_replace("2023-01-01", pick_timestamp()),
            )
            for key in address_ids
        ],
    }

    orders = []
    lines = []
    payments = []
    shipments = []
    sessions = []
    for order_id in range(2**33, 2**33 + 500):
        buyer_id = maybe_replace(pick_skewed_id(customer_ids[:60]), 99)
        ordered_at = pick_timestamp()
        is_hot_key = order_id == 2**33
        if order_id % 50 != 7:
            orders.append(
                rows.order(
                    order_id,
                    customer_id=buyer_id,
                    order_date=ordered_at,
                    channel_id=maybe_replace(pick(1, 2), 1, 3),
                    store_id=pick(None, None, 1, 2, 3, 88),
                    billing_address_id=maybe_replace(
                        None, pick(*address_by_customer.values())
                    ),
                    shipping_address_id=pick(
                        address_by_customer[buyer_id],
                        address_by_customer[buyer_id],
                        pick(*address_ids),
                        pick(1, 2, 999, 1000),
                    ),
                    status=maybe_replace(
                        pick(*_COMMON_STATUSES), "CREATED", "paid", None
                    ),
                    currency_code=maybe_replace("ARS", "ARS ", None),
                    subtotal=pick(*_AMOUNTS),
                    total_amount=pick(*_AMOUNTS),
                    tax_amount=pick("21", "21.01", "0.12", "-0.12", "9450"),
                    shipping_fee=pick("0", "10", "100", "-10"),
                )
            )
        for _ in range(300 if is_hot_key else maybe_replace(pick(1, 2, 3), 0, 1)):
            lines.append(
                rows.line(
                    len(lines) * 3 - 64,
                    order_id=order_id,
                    product_id=rng.randint(1, 15),
                    quantity=pick(1, 1, 3, 0, -2),
                    unit_price=pick(*_AMOUNTS),
                    discount_amount=pick("0", "0.01"),
                    line_total=pick(*_AMOUNTS),
                )
            )
        for _ in range(1 if is_hot_key else maybe_replace(1, 0, 1, 2, 5)):
            payments.append(
                rows.payment(
                    9_000 - len(payments),
                    order_id=order_id,
                    amount=pick(*_AMOUNTS),
                    paid_at=maybe_replace(add_jitter(ordered_at), None),
                    method=maybe_replace(
                        pick("CASH", "CARD", "TRANSFER", "GATEWAY"),
                        "CARD",
                        "card",
                        None,
                    ),
                    status=maybe_replace(
                        pick("PAID", "PAID", "FAILED", "REFUNDED"),
                        "PENDING",
                        "PAID ",
                        None,
                    ),
                    transaction_ref=pick("T-1", "T-1", "", None),
                    failed_at=maybe_replace(None, add_jitter(ordered_at)),
                    cancelled_at=maybe_replace(None, pick_timestamp()),
                    refunded_at=maybe_replace(None, pick_timestamp()),
                )
            )
        for _ in range(150 if is_hot_key else pick(0, 1, 1, 2)):
            shipped_at = add_jitter(ordered_at)
            shipments.append(
                rows.shipment(
                    7_000 - len(shipments),
                    order_id=order_id,
                    carrier=pick("Posta", "Desconocido", "", None),
                    tracking_number=maybe_replace("P-1", "", None),
                    shipped_at=maybe_replace(shipped_at, None),
                    status=maybe_replace(
                        "DELIVERED", "READY", "SHIPPED", "CANCELLED", "delivered", None
                    ),
                    delivered_at=maybe_replace(add_jitter(shipped_at), None),
                )
            )
        for _ in range(4):
            started_at = ordered_at - timedelta(seconds=pick(*_OFFSET_SECONDS))
            sessions.append(
                rows.session(
                    len(sessions) - 100,
                    customer_id=pick(None, buyer_id, buyer_id, 98),
                    started_at=started_at,
                    ended_at=None if rng.random() < 0.02 else add_jitter(started_at),
                    source=pick(
                        "ads", "direct", "referral", "organic", "Ads", "unknown", None
                    ),
                    device=pick("desktop", "mobile", "tablet", " mobile", None),
                )
            )
    orders[0].update(channel_id=1, status="PAID")
    payments[0].update(method="CARD")
    sessions.append(
        rows.session(
            -(2**63),
            customer_id=100,
            started_at="1969-12-31 23:59:30",
            ended_at="9999-12-31",
        )
    )
    responses = [
        rows.response(
            key,
            customer_id=maybe_replace(pick_skewed_id(customer_ids), None, 99),
            channel_id=maybe_replace(pick(1, 2), 3),
            score=rng.randint(-1, 11),
            comment=pick(*_TEXTS),
            responded_at=add_jitter(pick_timestamp()),
        )
        for key in range(600)
    ]
    transactions = {
        "sales_order": orders,
        "sales_order_item": lines,
        "payment": payments,
        "shipment": shipments,
        "web_session": sessions,
        "nps_response": responses,
    }
    return tables | {
        name: add_duplicates(table) for name, table in transactions.items()
    }
