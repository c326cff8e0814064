"""How active someone was in the time before each of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_activity(events: DataFrame, key: str, who: str, time: str, amount: str, days: int) -> DataFrame:
    """(key, who, time, earlier, earlier_amount), one row per event.

    ``earlier`` counts the other events of the same ``who`` from ``days``
    days before the event's ``time`` until just before it; those at exactly
    the same time don't count.  ``earlier_amount`` is the sum of their
    amounts, null ones left out.  Both are null if ``who`` is.  ``events`` has
    one row per ``key``, and ``time`` is a timestamp without time zone.

    Events are counted by hour.  The whole hours in between come from sums per
    hour; only the first and the last hour are looked at row by row.  So the
    events of one very busy customer spread over many tasks.
    """
    hour = (F.unix_date(F.to_date(time)) * 24 + F.hour(time)).cast("long")
    known = events.where(F.col(who).isNotNull()).select(
        key, who, F.col(time).alias("_time"), hour.alias("_hour"), F.lit(1).cast("long").alias("_n"),
        F.coalesce(F.col(amount), F.lit(0).cast(events.schema[amount].dataType)).alias("_amount"),
        F.lit(False).alias("_begin"))
    # Where each event's period begins, as a row without a value of its own.
    begins = known.select(
        key, who, (F.col("_time") - F.make_dt_interval(F.lit(days))).alias("_time"),
        (F.col("_hour") - 24 * days).alias("_hour"), F.lit(0).cast("long").alias("_n"),
        F.lit(0).cast(known.schema["_amount"].dataType).alias("_amount"), F.lit(True).alias("_begin"))
    between = Window.partitionBy(who).orderBy("_hour").rangeBetween(1 - 24 * days, -1)
    hours = (known.groupBy(who, "_hour").agg(F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount"))
             .select(who, "_hour", F.sum("_n").over(between).alias("_n_between"),
                     F.sum("_amount").over(between).alias("_amount_between")))
    within = Window.partitionBy(who, "_hour")
    same_time = Window.partitionBy(who, "_hour", "_time")

    def in_hour(value: str):
        before = F.sum(value).over(within.orderBy("_time")) - F.sum(value).over(same_time)
        return F.when(F.col("_begin"), F.sum(value).over(within) - before).otherwise(before)

    parts = (known.unionByName(begins)
             .select(key, who, "_time", "_hour", "_begin", in_hour("_n").alias("_n"), in_hour("_amount").alias("_amount"))
             .join(hours, [who, "_hour"], "left"))

    def total(value: str):
        whole_hours = F.when(F.col("_begin"), None).otherwise(F.col(f"{value}_between"))
        return F.sum(F.col(value)) + F.coalesce(F.sum(whole_hours), F.lit(0))

    kind = events.schema[time].dataType
    found = parts.groupBy(key, who).agg(F.max("_time").cast(kind).alias(time), total("_n").alias("earlier"),
                                        total("_amount").alias("earlier_amount"))
    return found.unionByName(events.where(F.col(who).isNull()).select(key, who, time), allowMissingColumns=True)
