"""An accumulating snapshot with one row per order, updated as its milestone events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from tillhouse.functions.dates import days_between
from tillhouse.functions.values import any_of, alias_columns
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.storage import (
    delete_materialized,
    materialize,
    create_scratch_dir,
)

MILESTONES = ("ordered_at", "paid_at", "shipped_at", "delivered_at")
FEED_SCHEMA = (
    "batch STRING, order_id BIGINT, milestone STRING, happened_at TIMESTAMP_NTZ"
)

ORDER_MILESTONES = TableSpec(
    "order_milestones",
    """order_id BIGINT, ordered_at TIMESTAMP_NTZ, paid_at TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ,
       delivered_at TIMESTAMP_NTZ, days_order_to_door DECIMAL(10,1), inserted_batch STRING, updated_batch STRING""",
)


def milestone_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/{ORDER_MILESTONES.name}",
        ORDER_MILESTONES.schema,
        ["order_id"],
    )


def merge_change_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Merge a change feed into the stored table, batch by batch in ascending order, and return the table.

    The feed must match ``FEED_SCHEMA``, and each ``milestone`` must be one of ``MILESTONES``.
    Batches that are already committed are skipped, so a restart resumes from the first unfinished one.
    The feed is read once and staged in partitions by batch, so that each merge reads only its own events.
    """
    spark = feed.sparkSession
    table = milestone_table(spark, output_dir)
    last_batch = table.last_batch()
    pending = feed if last_batch is None else feed.filter(col("batch") > last_batch)

    staging_dir = create_scratch_dir(spark, "feed")
    pending.write.mode("overwrite").partitionBy("batch").parquet(staging_dir)
    pending = spark.read.schema(pending.schema).parquet(staging_dir)
    for (batch,) in sorted(pending.select("batch").distinct().collect()):
        merge_batch(table, batch, pending.filter(col("batch") == batch))
    return table.read()


def merge_batch(table: KeyedTable, batch: str, events: DataFrame) -> None:
    """Upsert one batch, inserting new orders and updating those whose milestones have changed.

    The earliest timestamp per milestone is kept, so duplicate events have no effect.
    Events may arrive before their order.
    """
    earliest_timestamps = {
        f"new_{name}": F.min(when(col("milestone") == name, col("happened_at")))
        for name in MILESTONES
    }
    incoming = materialize(
        events.groupBy("order_id").agg(*alias_columns(**earliest_timestamps))
    )
    merged = {name: least(name, f"new_{name}") for name in MILESTONES}
    changes = (
        incoming.join(table.read(among=incoming), "order_id", "left")
        .filter(any_of(~value.eqNullSafe(col(name)) for name, value in merged.items()))
        .select(
            "order_id",
            *alias_columns(
                **merged,
                inserted_batch=coalesce("inserted_batch", lit(batch)),
                updated_batch=lit(batch),
            ),
        )
        .withColumn("days_order_to_door", days_between("ordered_at", "delivered_at"))
    )
    table.upsert(batch, changes)
    delete_materialized(incoming)
