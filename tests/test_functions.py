"""Tests that compare column expressions with plain Python reference results."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    dayofmonth,
    lit,
    sort_array,
)

from tests.comparing import collect_sorted_rows
from tillhouse.config import SETTINGS_CONF, Promotion, Season, Settings, WeekdayEvent
from tillhouse.functions import dates
from tillhouse.functions.business_days import BusinessCalendar
from tillhouse.functions.numbers import decile_from_histogram, ratio
from tillhouse.lifecycle.campaigns import tag_campaigns
from tillhouse.operators.frames import literal_table


def make_date_range(spark, start_date: date, num_days: int):
    return spark.range(num_days).select(
        date_add(lit(start_date), col("id").cast("int")).alias("day")
    )


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, digits):
    rng = random.Random(digits)
    pairs = [
        (Decimal(cents).scaleb(-2), count)
        for cents in range(-105, 106, 5)
        for count in (-8, 1, 2, 3, 200, 2000)
    ]
    pairs += [
        (Decimal(rng.randrange(10**20)).scaleb(-2), rng.randrange(10**9, 10**13))
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*pairs, (Decimal("2.01"), 2)], "amount decimal(22,2), count bigint"
    )

    for amount, count, rounded in df.select(
        "*", ratio("amount", "count", digits)
    ).collect():
        exact = Fraction(amount) / count * 10**digits
        assert (
            rounded
            == math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact)
            / 10**digits
        )
        assert str(rounded) != "-0.0"


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = literal_table(
        spark, [(1, 0), (1, None), (None, 1)], "part bigint, whole bigint"
    )
    assert collect_sorted_rows(df.select(ratio("part", "whole", 2))) == [(None,)] * 3


@pytest.mark.parametrize(
    ("histogram", "expected"),
    [
        ({"1.0": 1, "1.2": 1, "2.9": 1}, 2.5),
        ({"1.0": 1, "1.1": 1}, 1.0),
        ({"-1.1": 1, "-1.0": 1}, -1.0),
        ({"0.3": 9, "1.3": 1}, 0.4),
        ({"4.0": 9 * 10**11, "9.9": 10**11 + 1}, 9.9),
    ],
)
def test_ninth_decile_is_interpolated_and_truncated_toward_zero(
    spark, histogram, expected
):
    df = literal_table(
        spark, list(histogram.items()), "days decimal(10,1), times bigint"
    )
    assert df.agg(decile_from_histogram("days", 9, "times")).first()[0] == expected


@pytest.mark.parametrize(
    ("start", "end", "seconds", "minutes", "hours"),
    [
        ("2024-01-01 10:00:50", "2024-01-01 10:01:10", 20, 1, "0.0"),
        ("2024-01-01 10:03:00", "2024-01-01 10:00:59", -121, -3, "-0.1"),
        ("2024-03-10 01:30:00", "2024-03-10 02:30:00", 3600, 60, "1.0"),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", 7200, 120, "2.0"),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 40, 1, "0.0"),
    ],
)
def test_durations_use_wall_clock_time_regardless_of_time_zone(
    spark, start, end, seconds, minutes, hours
):
    df = literal_table(spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz")
    durations = [
        fn("start", "end")
        for fn in (dates.seconds_between, dates.minutes_between, dates.hours_between)
    ]
    assert collect_sorted_rows(df.select(durations)) == [
        (seconds, minutes, Decimal(hours))
    ]


@pytest.mark.parametrize("first", [date(2023, 12, 1), date(1969, 11, 1)])
@pytest.mark.parametrize("holiday_count", [0, 40])
def test_business_days_skip_weekends_and_consecutive_holidays(
    spark, first, holiday_count
):
    all_days = [first + timedelta(offset) for offset in range(160)]
    holidays = random.Random(3).sample(all_days[:120], holiday_count)
    business_days = [
        day for day in all_days if day.isoweekday() <= 5 and day not in holidays
    ]
    calendar = BusinessCalendar(holidays)

    df = make_date_range(spark, first, 120).withColumn("number", calendar.number("day"))
    for day, rolled, shifted in df.select(
        "day", calendar.day("number"), calendar.day(col("number") + 5)
    ).collect():
        upcoming_days = [candidate for candidate in business_days if candidate >= day]
        assert (rolled, shifted) == (upcoming_days[0], upcoming_days[5])


def test_campaigns_can_overlap_and_span_month_and_year_boundaries(spark):
    settings = Settings(
        promotions=(),
        seasons=(Season("winter", "12-31", "01-02"),),
        weekday_events=(
            WeekdayEvent(
                "first_friday", weekday=5, occurrences=(1,), months=(1,), lead_days=4
            ),
        ),
    )
    tagged_df = tag_campaigns(
        make_date_range(spark, date(2024, 12, 29), 7), "day", settings
    )
    days_df = tagged_df.groupBy("campaign").agg(
        sort_array(collect_list(dayofmonth("day")))
    )
    assert dict(days_df.collect()) == {
        "none": [4, 29],
        "winter": [1, 2, 31],
        "first_friday": [1, 2, 3, 30, 31],
    }


def test_session_conf_overrides_default_settings(spark):
    session = spark.newSession()
    session.conf.set(
        SETTINGS_CONF,
        """{"tax_rate": 0.105, "snapshot": "2026-01-31 23:59:59", "holidays": ["2026-01-01"], "promotions":
            [{"name": "sale", "first_day": "2026-01-02", "last_day": "2026-01-03",
              "discount": 1, "free_shipping": true}]}
        """,
    )
    assert Settings.from_session(session) == Settings(
        tax_rate=Decimal("0.105"),
        snapshot=datetime(2026, 1, 31, 23, 59, 59),
        holidays=(date(2026, 1, 1),),
        promotions=(
            Promotion("sale", date(2026, 1, 2), date(2026, 1, 3), Decimal(1), True),
        ),
    )
    assert Settings.from_session(spark) == Settings()


@pytest.mark.parametrize(
    "text", ['{"tax": 0.1}', '{"base_year": "2024"}', '{"sale_statuses": "PAID"}']
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)
