"""Cell files: a load's cells, sorted, one directory per target region.

Files hold ``row_key, family, qualifier, cell_value`` and live under
``<output>/region_id=<r>/``.  Inside every file the cells are strictly
ascending by (row key, family, qualifier), which is what a sorted store
accepts for a bulk load.  A region may have several files, each covering its
own contiguous key range, so a large region is written by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.regions import Region, region_of
from . import fs

CELL_FILE_SCHEMA = ("row_key string, family string, qualifier string, "
                    "cell_value string, version long, region_id int")
SORT = ["region_id", "row_key", "family", "qualifier"]


# Aim for range partitions of about this many input bytes each.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Spark reports a size beyond this when it knows nothing about the data.
UNKNOWN_BYTES = 1 << 60


# Below this many input bytes per partition, more partitions only add tasks.
MIN_PARTITION_BYTES = 1024 * 1024


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """A partition count that follows the data.

    From Catalyst's size estimate of ``df``: one partition per
    ``target_bytes``, and never fewer than two tasks per core while each
    partition still gets at least ``MIN_PARTITION_BYTES`` (the work after a
    range shuffle - expanding records into cells, sorting, writing - is
    CPU-bound and should use every core).  Range partitions are not
    coalesced or split at run time the way hash shuffles are, so the count
    is chosen up front rather than taken from the session's shuffle setting.
    Data of unknown size (a JDBC source, rows from the driver) gets a partition
    per core; pass the count where such a source is large.
    """
    spark = df.sparkSession
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= UNKNOWN_BYTES:
        return spark.sparkContext.defaultParallelism
    by_size = -(-size // target_bytes)
    by_cores = min(2 * spark.sparkContext.defaultParallelism, -(-size // MIN_PARTITION_BYTES))
    return max(1, by_size, by_cores)


def range_partition(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Contiguous key ranges per partition, region by region."""
    n = partitions or partitions_for(df)
    return df.repartitionByRange(n, "region_id", "row_key")


def write_cell_files(cells: DataFrame, path: str, version: int | None = None,
                     repartition: bool = True, partitions: int | None = None) -> str:
    """Replace ``path`` with the cells as sorted files, one directory per region.

    ``cells`` carry ``region_id``.  With ``repartition`` the cells are first
    range-partitioned on (region, key); a caller that already partitioned
    the records that way passes ``False`` and no second shuffle happens.
    Every cell carries ``version`` (null when not given).  The files are
    written next to ``path`` and swapped in whole.
    """
    spark = cells.sparkSession
    data = range_partition(cells, partitions) if repartition else cells
    data = data.select("row_key", "family", "qualifier", "cell_value",
                       F.lit(version).cast("long").alias("version"), "region_id") \
               .sortWithinPartitions(*SORT)
    tmp = fs.sibling(path, "incoming")
    data.write.partitionBy("region_id").parquet(tmp)
    swap = fs.DirectorySwap(spark)
    try:
        swap.replace(tmp, path)
    except Exception:
        swap.rollback()
        fs.delete_own(spark, tmp)
        raise
    swap.commit()
    return path


def read_cell_files(spark: SparkSession, path: str) -> DataFrame:
    """Cells of a cell-file directory, with their ``region_id``."""
    return spark.read.schema(CELL_FILE_SCHEMA).option("basePath", path).parquet(path)


# What is known of consecutive cells of one file: enough to check them against their neighbours.
_KEYS = ("row_key", "family", "qualifier")
_STRETCH = {"file": "long", "begin": "long", "region_id": "int", "cells": "long", "min_key": "string", "max_key": "string",
            "misordered": "long", "misplaced": "long", **{f"{end}_{key}": "string" for end in ("first", "last") for key in _KEYS}}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _not_after(rows: pa.RecordBatch) -> int:
    """Cells that are not strictly after the one before them."""
    wrong = None
    for key in reversed(_KEYS):
        before, here = rows[key][:-1], rows[key][1:]
        less = pc.less(here, before)
        equal = pc.equal(here, before)
        wrong = pc.or_(less, equal if wrong is None else pc.and_(equal, wrong))
    return pc.sum(wrong).as_py() or 0


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in _STRETCH.items()])
    for batch in batches:
        file, place = batch["file"].to_numpy(), batch["place"].to_numpy()
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(place) != 1)) + 1
        found = []
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)]):
            if end > begin:
                rows = batch.slice(begin, end - begin)
                span = pc.min_max(rows["row_key"]).as_py()
                ends = {f"{name}_{key}": rows[key][at].as_py() for name, at in (("first", 0), ("last", -1)) for key in _KEYS}
                found.append({"file": file[begin], "begin": place[begin], "region_id": rows["region_id"][0].as_py(),
                              "cells": end - begin, "min_key": span["min"], "max_key": span["max"],
                              "misordered": _not_after(rows), "misplaced": pc.sum(rows["misplaced"]).as_py() or 0, **ends})
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def validate_cell_files(spark: SparkSession, path: str, regions: list[Region]) -> DataFrame:
    """Per region with cells: count, key range, misordered and misplaced cells.

    A cell is misordered when it is not strictly after the previous cell of
    the same file; misplaced when its key lies outside its directory's
    region.  Cells are checked where they are read, some thousand at a time;
    only the ends of such a stretch are then compared with its neighbours', so
    no cell is shuffled and a large file is checked by several tasks.
    """
    inside = region_of(F.col("row_key"), regions) == F.col("region_id")
    cells = read_cell_files(spark, path).select(
        *_KEYS, "region_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
        (~F.coalesce(inside, F.lit(False))).alias("misplaced"))
    before = Window.partitionBy("file").orderBy("begin")
    first, last = (F.struct(*[F.col(f"{end}_{key}").alias(key) for key in _KEYS]) for end in ("first", "last"))
    return (cells.mapInArrow(_summarised, ", ".join(f"{name} {kind}" for name, kind in _STRETCH.items()))
            .withColumn("misordered", F.col("misordered") + F.coalesce((first <= F.lag(last).over(before)).cast("long"), F.lit(0)))
            .groupBy("region_id").agg(
                F.sum("cells").alias("cells"), F.min("min_key").alias("min_key"), F.max("max_key").alias("max_key"),
                F.sum("misordered").alias("misordered"), F.sum("misplaced").alias("misplaced")))


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """Per region of a cell-file directory: files, their bytes and cells.

    Only file metadata and the partition column are read.
    """
    per_file = (read_cell_files(spark, path)
                .select("region_id", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_size").alias("_size"))
                .groupBy("region_id", "_file").agg(F.count(F.lit(1)).alias("_cells"),
                                                   F.max("_size").alias("_size")))
    return per_file.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_size").cast("long").alias("bytes"),
        F.sum("_cells").cast("long").alias("cells"))
