"""Windowed rows as they stream in, with late rows diverted.

Monthly extracts run at midnight of their data date and take the month
before it.  A source row belongs to the window of the first data date after
its transaction time (a row exactly on a bound belongs to none); it is *late*
when it was written (``time_stamp``, epoch milliseconds) at or after that
date's midnight, because the extract had already run.  Each micro-batch
writes its on-time rows under ``rows/`` and its late rows under ``late/``,
partitioned by data date, in directories named after the batch id so that a
replayed batch replaces its own output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import fs


def window_data_date(trn_time: Column) -> Column:
    """Data date (``yyyyMMdd``) of the monthly window holding ``trn_time``; null on a bound."""
    month_start = F.trunc(F.to_date(trn_time), "MM")
    return F.when(trn_time == month_start.cast("timestamp_ntz"), F.lit(None)).otherwise(
        F.date_format(F.add_months(month_start, 1), "yyyyMMdd"))


def classify_rows(rows: DataFrame, time_col: str = "trn_time", written_col: str = "time_stamp") -> DataFrame:
    """Rows with their window's data date and whether they arrived after it closed."""
    d = window_data_date(F.col(time_col))
    closes = F.unix_timestamp(F.to_timestamp(d, "yyyyMMdd")) * 1000
    return rows.select("*", d.alias("data_date"),
                       (F.col(written_col) >= closes).alias("late"),
                       (F.col(written_col) - closes).alias("late_by_ms"))


def start_late_row_capture(spark: SparkSession, source_path: str, schema: T.StructType,
                           out_path: str, checkpoint: str, available_now: bool = True,
                           fmt: str = "parquet") -> StreamingQuery:
    rows = spark.readStream.schema(schema).format(fmt).load(source_path)
    classified = classify_rows(rows).where(F.col("data_date").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, cond in (("rows", ~F.col("late")), ("late", F.col("late"))):
            target = posixpath.join(out_path, name, f"batch={batch_id}")
            tmp = fs.sibling(target, "incoming")
            batch.where(cond).drop("late").write.partitionBy("data_date").parquet(tmp)
            swap = fs.DirectorySwap(spark)
            swap.replace(tmp, target)
            swap.commit()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, out_path: str, name: str, schema: T.StructType) -> DataFrame:
    """On-time (``rows``) or late (``late``) output of the capture."""
    full = T.StructType(list(schema.fields) + [T.StructField("late_by_ms", T.LongType()),
                                               T.StructField("batch", T.LongType()),
                                               T.StructField("data_date", T.StringType())])
    path = posixpath.join(out_path, name)
    if not fs.has_files(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)
