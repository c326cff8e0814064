"""Key ranges of the target table, global key order and split keys.

A target table is cut into regions, contiguous row-key ranges with an
inclusive start and an exclusive end (empty meaning unbounded), compared as
text in code-point order, which is the order of Spark strings.

Region lists are small by nature (a few per table, thousands at most) and
are read to the driver once as job parameters; the size is checked.  Keys are
then placed with a balanced tree of comparisons built from those bounds, a
binary search that runs inside generated code with no join and no shuffle.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Region:
    region_id: int
    start_key: str
    end_key: str


def table_regions(bounds: DataFrame, table: str) -> list[Region]:
    """The regions of one table in key order, checked to cover all keys."""
    rows = (bounds.where(F.col("table_name") == table)
                  .select("region_id", "start_key", "end_key").collect())
    regions = [Region(int(r.region_id), r.start_key or "", r.end_key or "") for r in rows]
    return order_regions(regions, table)


def order_regions(regions: list[Region], table: str = "table") -> list[Region]:
    regions = sorted(regions, key=lambda r: (r.start_key != "", r.start_key.encode("utf-8")))
    if not regions:
        return regions
    if regions[0].start_key != "" or regions[-1].end_key != "":
        raise ValueError(f"{table}: regions do not cover all keys")
    for left, right in zip(regions, regions[1:]):
        if left.end_key != right.start_key:
            raise ValueError(f"{table}: regions {left.region_id} and {right.region_id} are not contiguous")
    return regions


def region_of(key: Column, regions: list[Region]) -> Column:
    """Region id of ``key``: the last region that starts at or before it.

    The starts are laid out in blocks, as many as each block is long, so a
    key is compared with one start per block and then with those of one block.
    """
    if not regions:
        return F.lit(None).cast("int")
    width = math.isqrt(len(regions) - 1) + 1
    blocks = [regions[at:at + width] for at in range(0, len(regions), width)]
    last = lambda starts: F.size(F.filter(starts, lambda start: start <= key)) - 1
    block = last(F.lit([b[0].start_key for b in blocks]))
    starts = F.get(F.array(*[F.lit([r.start_key for r in b]) for b in blocks]), block)
    ids = F.get(F.array(*[F.lit([r.region_id for r in b]) for b in blocks]), block)
    return F.when(key.isNotNull(), F.get(ids, last(starts))).cast("int")


def assign_regions(df: DataFrame, regions: list[Region], key: str = "row_key",
                   one_partition_per_region: bool = False) -> DataFrame:
    """Add ``region_id``; optionally put each region into its own partition."""
    out = df.withColumn("region_id", region_of(F.col(key), regions))
    if one_partition_per_region and regions:
        slots = [Region(i, r.start_key, r.end_key) for i, r in enumerate(regions)]
        out = (out.withColumn("_slot", region_of(F.col(key), slots))
                  .repartitionById(len(regions), "_slot").drop("_slot"))
    return out


def in_key_range(key: Column, start: str | None, stop: str | None) -> Column:
    """``start <= key < stop``; an empty or missing bound is unbounded."""
    cond = key.isNotNull()
    if start:
        cond = cond & (key >= F.lit(start))
    if stop:
        cond = cond & (key < F.lit(stop))
    return cond


# --- global key order ----------------------------------------------------

_LOW_BITS = (1 << 33) - 1


def rank_keys(keys: DataFrame, key: str = "row_key", partitions: int | None = None) -> DataFrame:
    """Each distinct key with its 0-based position in code-point order.

    The keys are range-partitioned and sorted inside each partition, so every
    partition holds one contiguous key range.  ``monotonically_increasing_id``
    then numbers the rows of each partition in order (partition number in
    the upper bits, row number in the lower 33 bits).  The row counts per
    partition, one small row per partition, give each partition's offset,
    which a broadcast join adds.  No task ever sees more than its own range
    and the output keeps the range partitioning.
    """
    from ..session import shared_dir
    from ..sources.cellfiles import partitions_for

    distinct = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    n = partitions or partitions_for(distinct)
    ordered = distinct.repartitionByRange(n, key).sortWithinPartitions(key)
    tagged = ordered.select(F.col(key), F.monotonically_increasing_id().alias("_id"))
    tagged = tagged.select(F.col(key), F.shiftright("_id", 33).alias("_part"),
                           F.col("_id").bitwiseAND(F.lit(_LOW_BITS)).alias("_idx"))
    # The numbering is read twice below.  Written once, it is the same for both
    # reads and for a task that runs again after a lost executor.
    shared_dir(keys.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .select(F.col(key), (F.col("_offset") + F.col("_idx")).alias("position")))


def sort_by_row_key(df: DataFrame, key: str = "row_key",
                    num_partitions: int | None = None) -> DataFrame:
    """Records in total ascending order of their key compared as text.

    Range partitions hold contiguous key ranges, partitions in key order, and
    each is sorted inside; writing the result keeps that order file by file.
    """
    from ..sources.cellfiles import partitions_for

    n = num_partitions or partitions_for(df)
    return df.repartitionByRange(n, key).sortWithinPartitions(key)


def keys_at_ranks(ranked: DataFrame, ranks: list[int], key: str = "row_key") -> dict[int, str]:
    """Keys at the given positions of a ranked key set (a handful of rows)."""
    if not ranks:
        return {}
    rows = ranked.where(F.col("position").isin(sorted(set(ranks)))).collect()
    return {int(r.position): r[key] for r in rows}


def equal_split_ranks(n: int, regions: int) -> list[int]:
    """0-based ranks of the split keys that cut ``n`` keys into equal regions."""
    return [(i * n) // regions for i in range(1, regions)]


def split_plan(counts: list[int], limit: int) -> list[list[int]]:
    """Repeatedly halve regions holding more than ``limit`` keys.

    ``counts`` are the key counts of consecutive regions.  Works on key ranks
    only: a region is a rank interval [lo, hi) and is cut at
    ``lo + (hi - lo) // 2`` until no interval is longer than ``limit``.
    Returns, per original region, the ranks at which it is cut.
    """
    cuts = []
    lo = 0
    for c in counts:
        pending, region_cuts = [(lo, lo + c)], []
        while pending:
            a, b = pending.pop()
            if b - a > limit:
                mid = a + (b - a) // 2
                region_cuts.append(mid)
                pending += [(a, mid), (mid, b)]
        cuts.append(sorted(region_cuts))
        lo += c
    return cuts


def merge_plan(counts: list[int], minimum: int) -> list[tuple[int, int]]:
    """Repeatedly merge the smallest region below ``minimum`` with a neighbour.

    Each step takes the region with the smallest count (ties: the lower start)
    and merges it with the neighbour of smaller count (ties: the left one),
    while there are at least two regions and one is below the minimum.
    Returns the merged runs as (first, last) indexes of the original regions.
    """
    runs = [[i, i, c] for i, c in enumerate(counts)]
    while len(runs) >= 2 and min(r[2] for r in runs) < minimum:
        k = min(range(len(runs)), key=lambda i: (runs[i][2], i))
        if k == 0:
            j = 1
        elif k == len(runs) - 1:
            j = k - 1
        else:
            j = k - 1 if runs[k - 1][2] <= runs[k + 1][2] else k + 1
        a, b = min(k, j), max(k, j)
        runs[a:b + 1] = [[runs[a][0], runs[b][1], runs[a][2] + runs[b][2]]]
    return [(r[0], r[1]) for r in runs]


def region_key_counts(keys: DataFrame, regions: list[Region], key: str = "row_key") -> list[int]:
    """Distinct keys per region, in region order (one small row per region)."""
    counted = (assign_regions(keys.select(key).where(F.col(key).isNotNull()).distinct(),
                              regions, key)
               .groupBy("region_id").count().collect())
    by_id = {r.region_id: r["count"] for r in counted}
    return [int(by_id.get(r.region_id, 0)) for r in regions]


def smallest_hashes(keys: DataFrame, size: int, key: str = "row_key", seed: int = 17) -> DataFrame:
    """(key, hash) of the ``size`` distinct keys with the smallest hashes.

    Each task keeps only the smallest ones that it has seen, and what the
    tasks kept is merged, so the keys are read once and a key counts once
    however often it occurs.
    """
    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({key: [], "hash": []}).astype({key: object, "hash": "int64"})
        for frame in frames:
            if len(kept) == size:
                frame = frame[frame["hash"] < kept["hash"].iloc[-1]]
            if len(frame):
                kept = pd.concat([kept, frame]).drop_duplicates(key).nsmallest(size, "hash")
        yield kept

    hashed = keys.where(F.col(key).isNotNull()).select(key, F.xxhash64(key, F.lit(seed)).alias("hash"))
    return hashed.mapInPandas(keep, f"`{key}` string, hash long").distinct().orderBy("hash", key).limit(size)


def approx_quantile_keys(keys: DataFrame, parts: int, key: str = "row_key",
                         sample_size: int = 65_536, seed: int = 17) -> list[str]:
    """Near-equal split keys from one pass over the keys.

    The ``sample_size`` distinct keys with the smallest hashes are a uniform
    sample of all distinct keys.  The rank of a split key misses its share by
    a fraction of sqrt(1 / sample_size) / 2 as standard deviation; by default
    1% of all keys is five of these.  With no more distinct keys than that the
    split keys are exact.
    """
    sample = sorted((row[key] for row in smallest_hashes(keys, sample_size, key, seed).collect()), key=str.encode)
    return list(dict.fromkeys(sample[rank] for rank in equal_split_ranks(len(sample), parts) if rank < len(sample)))
