"""Campaign calendar and campaign tagging."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    pmod,
    size,
    when,
)

from tillhouse.config import Promotion, Season, Settings, WeekdayEvent
from tillhouse.functions.dates import date_key, as_date, iso_weekday
from tillhouse.functions.values import any_of
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.skew import lookup
from tillhouse.sources.extract import Extract
from tillhouse.sources.storage import materialize

NO_CAMPAIGN = "none"


def tag_campaigns(
    df: DataFrame, date_col: str, settings: Settings, *, like: DataFrame | None = None
) -> DataFrame:
    """Explode each row into one row per ``campaign`` active on its date, or a single ``NO_CAMPAIGN`` row if none is.

    ``like`` is an optional DataFrame with the same dates that is cheaper to scan.
    """
    calendar = materialize(
        build_campaign_calendar(
            (like or df).select(date_col).distinct(), date_col, settings
        )
    )
    tagged = lookup(df, calendar, date_col, "inner", like=like)
    return tagged.select(*df.columns, explode("campaigns").alias("campaign"))


def build_campaign_calendar(
    dates: DataFrame, date_col: str, settings: Settings
) -> DataFrame:
    """Add an array of active ``campaigns`` to each date. Rules are evaluated once per date rather than per order."""
    campaign_rules = defaultdict(list)
    for promotion in settings.promotions:
        campaign_rules[promotion.name].append(
            is_during_promotion(col(date_col), promotion)
        )
    for season in settings.seasons:
        campaign_rules[season.name].append(_is_during_season(col(date_col), season))
    for event in settings.weekday_events:
        campaign_rules[event.name].append(_is_during_event(col(date_col), event))

    tags = array_compact(
        array(
            *(
                when(any_of(conditions), name)
                for name, conditions in campaign_rules.items()
            )
        )
    )
    return dates.withColumn(
        "campaigns", when(size(tags) > 0, tags).otherwise(lit([NO_CAMPAIGN]))
    )


def tag_orders(extract: Extract) -> DataFrame:
    """Tag every order, regardless of status or channel, with the campaigns active on its order date."""
    orders = extract["sales_order"].select(
        "order_id", as_date("order_date").alias("order_day")
    )
    tagged = tag_campaigns(
        deduplicate(orders), "order_day", extract.settings, like=orders
    )
    return tagged.select("order_id", "campaign", "order_day")


def is_during_promotion(day: Column, promotion: Promotion) -> Column:
    return day.between(promotion.first_day, promotion.last_day)


def _is_during_season(day: Column, season: Season) -> Column:
    start, end = (
        int(text.replace("-", "")) for text in (season.first_day, season.last_day)
    )
    month_and_day = date_key(day) % 10_000
    on_or_after_start = month_and_day >= start
    on_or_before_end = month_and_day <= end
    return (
        on_or_after_start & on_or_before_end
        if start <= end
        else on_or_after_start | on_or_before_end
    )


def _is_during_event(day: Column, event: WeekdayEvent) -> Column:
    """Check whether the event falls on ``day`` or within the following ``event.lead_days`` days."""
    days_to_weekday = pmod(event.weekday - iso_weekday(day), lit(7))

    def is_event_at_offset(days: Column) -> Column:
        candidate = date_add(day, days)
        occurrence = ceil(dayofmonth(candidate) / 7)
        return (
            (days <= event.lead_days)
            & month(candidate).isin(*event.months)
            & occurrence.isin(*event.occurrences)
        )

    return any_of(
        is_event_at_offset(days_to_weekday + weeks * 7)
        for weeks in range(event.lead_days // 7 + 1)
    )
