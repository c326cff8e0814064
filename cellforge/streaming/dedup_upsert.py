"""Latest row per key from a stream of source writes, upserted into a table.

The source table is read as a stream of files.  A streaming aggregation keeps,
per key, the greatest row by (write time, sequence number, whole row in table
order) - a single ``max`` over a struct of those columns, held in the state
store and updated as rows arrive.  Each micro-batch emits the keys it changed
and upserts them into the target, written under a directory named after the
batch id (replaced when a batch is replayed), so a stop and restart from the
checkpoint neither loses nor doubles anything.  The target's current row per
key is the greatest of its stored rows, which does not depend on how the
rows were batched or in which order they arrived.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import fs


def latest_struct(columns: list[str], order_by: list[str]) -> F.Column:
    """A struct that orders rows by ``order_by`` then by every column in table order."""
    ordered = list(order_by) + [c for c in columns if c not in order_by]
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(ordered)])


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedup_upsert(spark: SparkSession, source_path: str, schema: T.StructType,
                       key: str, order_by: list[str], target_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet", rocksdb_state: bool = True) -> StreamingQuery:
    """Start the stream; the target holds every version of changed keys.

    The state holds one row per key for as long as the stream runs, so a new
    checkpoint keeps it in the RocksDB state store (on local disk, spilled
    and snapshotted to the checkpoint) rather than in executor memory.  An
    existing checkpoint keeps the store it was started with.
    """
    if rocksdb_state and not fs.exists(spark, posixpath.join(checkpoint, "offsets")):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.load(source_path)
    columns = [f.name for f in schema.fields]
    ordered = list(order_by) + [c for c in columns if c not in order_by]
    latest = (rows.groupBy(key).agg(F.max(latest_struct(columns, order_by)).alias("_m"))
                  .select(*[F.col(f"_m._o{i}").alias(c) for i, c in enumerate(ordered)])
                  .select(*columns))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target = posixpath.join(target_path, f"batch={batch_id}")
        tmp = fs.sibling(target, "incoming")
        batch.write.parquet(tmp)
        swap = fs.DirectorySwap(spark)
        swap.replace(tmp, target)
        swap.commit()

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_rows(spark: SparkSession, target_path: str, schema: T.StructType, key: str,
                 order_by: list[str]) -> DataFrame:
    """The target's current row per key: the greatest stored row."""
    columns = [f.name for f in schema.fields]
    stored = spark.read.schema(schema).parquet(posixpath.join(target_path, "batch=*"))
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last()
                                          for c in list(order_by) + [c for c in columns if c not in order_by]])
    return stored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
