"""Business rule settings shared by all jobs.

Override any of them with a JSON object in the Spark config ``spark.tillhouse.settings``,
or pass a ``Settings`` to ``read_extract``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, is_dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

SETTINGS_CONF = "spark.tillhouse.settings"


@dataclass(frozen=True)
class Promotion:
    """A campaign that discounts online prices over an inclusive date range."""

    name: str
    first_day: date
    last_day: date
    discount: Decimal
    free_shipping: bool


@dataclass(frozen=True)
class Season:
    """An annually recurring campaign, with dates in ``MM-dd`` format. It may cross a year boundary."""

    name: str
    first_day: str
    last_day: str


@dataclass(frozen=True)
class WeekdayEvent:
    """A campaign on the nth weekday (Monday is 1) of the given months and the ``lead_days`` days before it."""

    name: str
    weekday: int
    occurrences: tuple[int, ...]
    months: tuple[int, ...] = tuple(range(1, 13))
    lead_days: int = 0


@dataclass(frozen=True)
class Tariff:
    """The per-order shipping fee for a province."""

    province_id: int
    fee: Decimal


@dataclass(frozen=True)
class Settings:
    """Business dates, rates and thresholds. All times are local wall-clock times."""

    # Date range of the extract, and the minimum end date of the calendar.
    first_day: date = date(2024, 1, 1)
    snapshot: datetime = datetime(2025, 9, 30, 23, 59, 59)
    calendar_last_day: date = date(2025, 10, 31)

    # Sales and prices.
    sale_statuses: tuple[str, ...] = ("PAID", "FULFILLED")
    tax_rate: Decimal = Decimal("0.21")
    free_shipping_from: Decimal = Decimal("45000")
    amount_tolerance: Decimal = Decimal("0.01")

    # Fallback shipping tariffs for an extract whose province table has none. If used, they must cover every province.
    tariffs: tuple[Tariff, ...] = (
        Tariff(1, Decimal("1200")),
        Tariff(2, Decimal("1500")),
        Tariff(3, Decimal("1500")),
        Tariff(4, Decimal("1800")),
    )

    # Stores. Address IDs up to last_store_address_id belong to stores, higher ones to customers.
    last_store_address_id: int = 1000
    store_opening_hour: int = 10
    store_closing_hour: int = 21
    store_payment_seconds: int = 300
    holidays: tuple[date, ...] = (
        date(2024, 1, 1),
        date(2024, 5, 1),
        date(2024, 12, 25),
        date(2025, 1, 1),
        date(2025, 5, 1),
        date(2025, 12, 25),
    )

    # Payment, delivery and the follow-up satisfaction survey.
    payment_deadline_hours: int = 72
    recovery_hours: int = 168
    dispatch_cutoff_hour: int = 13
    transit_business_days: int = 5
    late_after_days: int = 7
    survey_days_after_delivery: int = 7
    survey_days_after_carry_out: int = 1
    survey_hour: int = 10

    # Months affected by a service incident. Their complaints are reported together.
    incident_months: tuple[str, ...] = ("2024-07", "2024-08")

    # Customer inactivity thresholds.
    inactive_after_days: int = 90
    dormant_after_order_days: int = 120
    dormant_after_signup_days: int = 180

    # Year-over-year comparison periods, and the tolerance within which a KPI counts as stable.
    base_year: int = 2024
    target_year: int = 2025
    compared_through_month: int = 9
    stable_band: Decimal = Decimal("1")

    # The as-of timestamp for point-in-time statuses, and the training cutoffs of the two models.
    status_cut_off: datetime = datetime(2025, 5, 14, 23, 59, 59)
    late_delivery_cut_off: date = date(2025, 5, 1)
    repurchase_cut_off: date = date(2025, 7, 1)
    repurchase_days: int = 90

    # Marketing calendar.
    promotions: tuple[Promotion, ...] = (
        Promotion(
            "hot_sale", date(2024, 5, 13), date(2024, 5, 15), Decimal("0.20"), True
        ),
        Promotion(
            "cyber_monday", date(2024, 11, 4), date(2024, 11, 6), Decimal("0.15"), True
        ),
        Promotion(
            "black_friday",
            date(2024, 11, 29),
            date(2024, 12, 1),
            Decimal("0.15"),
            False,
        ),
        Promotion(
            "hot_sale", date(2025, 5, 12), date(2025, 5, 14), Decimal("0.20"), True
        ),
    )
    seasons: tuple[Season, ...] = (
        Season("back_to_school", "02-15", "03-10"),
        Season("festive_season", "12-10", "12-24"),
        Season("year_end", "12-26", "12-31"),
    )
    weekday_events: tuple[WeekdayEvent, ...] = (
        WeekdayEvent(
            "fathers_day", weekday=7, occurrences=(3,), months=(6,), lead_days=10
        ),
        WeekdayEvent(
            "childrens_day", weekday=7, occurrences=(3,), months=(8,), lead_days=7
        ),
        WeekdayEvent(
            "mothers_day", weekday=7, occurrences=(3,), months=(10,), lead_days=10
        ),
        WeekdayEvent("newsletter", weekday=2, occurrences=(2, 4)),
    )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse overrides from a JSON object. Dates and times are ISO strings; unknown keys raise ``ValueError``."""
        return _convert_setting(json.loads(text, parse_float=Decimal), cls)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        """Return the default settings with any overrides from the Spark session config."""
        return cls.from_json(spark.conf.get(SETTINGS_CONF, "{}"))


def _convert_setting(value: Any, target_type: Any) -> Any:
    """Convert a JSON value to the setting's declared type."""
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        if unknown_keys := sorted(value.keys() - field_types.keys()):
            raise ValueError(
                f"{target_type.__name__} has no setting named {', '.join(unknown_keys)}"
            )
        return target_type(
            **{
                name: _convert_setting(item, field_types[name])
                for name, item in value.items()
            }
        )
    if get_origin(target_type) is tuple and isinstance(value, list):
        return tuple(_convert_setting(item, get_args(target_type)[0]) for item in value)
    if target_type in (date, datetime):
        return target_type.fromisoformat(value)
    if target_type is Decimal:
        return Decimal(value)
    if type(value) is not target_type:
        raise ValueError(
            f"{value!r} is not a valid {getattr(target_type, '__name__', target_type)}"
        )
    return value
