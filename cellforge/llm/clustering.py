"""Clusters around centroids, with vectors in Hilbert order and bounding boxes per block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved

# Whole numbers that stand for a component of 1.
SCALE = 1024
# Components up to this size keep every squared distance within 64 bits.
LARGEST = 150_000.0
# Vectors in a block.
BLOCK_ROWS = 256
# Bits of each coordinate on the Hilbert curve.
CURVE_BITS = 7


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row of ``points`` (whole numbers below 2**bits) on the Hilbert curve.

    Neighbours on the curve are neighbours in space.  Columns times bits must
    stay below 64.
    """
    x = points.T.astype(np.int64).copy()
    # From the highest bit down, each half-space turns or mirrors what lies below it.
    for bit in range(bits - 1, 0, -1):
        side, below = 1 << bit, (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] & side) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[k]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swapped)
            x[k] ^= swapped
    # The turned coordinates are a Gray code of the place.
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            parity ^= row >> bit & 1
            key = key << 1 | parity
    return key


class Block(NamedTuple):
    """Vectors that lie close together, with their bounding box."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to any vector in the box.

    The one nearest to the middle of the box is set against every other.  How
    much further away it is than another can be at most is known from the
    corner of the box that lies furthest towards the other one.
    """
    home = centroids[((centroids - (low + high) / 2) ** 2).sum(axis=1).argmin()]
    towards = centroids - home
    corner = np.where(towards > 0, high, low)
    lead = 2 * (corner * towards).sum(axis=1) + (home ** 2).sum() - (centroids ** 2).sum(axis=1)
    return np.flatnonzero(lead >= 0)


def nearest_centroid(block: Block, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each vector; of equals the first."""
    possible = candidates(block.low, block.high, centroids)
    distances = np.stack([((block.vectors - centroids[k]) ** 2).sum(axis=1) for k in possible])
    best = distances.argmin(axis=0)
    return possible[best], distances[best, np.arange(len(best))]


def block_sums(block: Block, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Per centroid how many vectors of the block are nearest to it, and their sum."""
    possible = candidates(block.low, block.high, centroids)
    if len(possible) == 1:
        return {int(possible[0]): (len(block.vectors), block.total)}
    cluster, _ = nearest_centroid(block, centroids)
    return {int(k): (int((cluster == k).sum()), block.vectors[cluster == k].sum(axis=0)) for k in np.unique(cluster)}


def whole_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """(vec_id, vector) of the usable vectors, as whole numbers: floor(SCALE * x)."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return (vectors.where((F.size("embedding") == components) & finite)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * SCALE).cast("long")).alias("vector")))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = rows.orderBy(ticket.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row["vector"] for row in drawn], np.int64)


def in_blocks(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``rows`` along a Hilbert curve, cut into blocks: ids, vectors (both packed), low, high, total.

    The curve runs through the space of the vectors' directions as seen from
    the first centroids, since these decide which centroid is nearest.
    """
    middle = centroids.mean(axis=0)
    axes = (centroids - middle)[:63 // CURVE_BITS]
    axes = axes / np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("long")
    def place(column: pd.Series) -> pd.Series:
        seen = np.stack(column.to_list()) - middle
        cosine = seen @ axes.T / np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-9)
        return pd.Series(hilbert_keys(((cosine + 1) / 2 * (2 ** CURVE_BITS - 1)).round().astype(np.int64)))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            all_vectors = np.stack(frame["vector"].to_list())
            found = []
            for begin in range(0, len(frame), BLOCK_ROWS):
                part = all_vectors[begin:begin + BLOCK_ROWS]
                found.append((frame["vec_id"].iloc[begin:begin + BLOCK_ROWS].to_list(), part.tobytes(),
                              part.min(axis=0), part.max(axis=0), part.sum(axis=0)))
            yield pd.DataFrame(found, columns=["ids", "vectors", "low", "high", "total"])

    ordered = rows.withColumn("place", place("vector")).repartitionByRange("place").sortWithinPartitions("place")
    return ordered.select(F.col("vec_id").cast("string").alias("vec_id"), "vector").mapInPandas(
        cut, "ids array<string>, vectors binary, low array<long>, high array<long>, total array<long>")


def _blocks(frame: pd.DataFrame) -> Iterator[Block]:
    for row in frame.itertuples():
        yield Block(np.frombuffer(row.vectors, np.int64).reshape(-1, len(row.low)), row.low, row.high, row.total)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters stay."""
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            count = np.zeros(len(centroids), np.int64)
            total = np.zeros(centroids.shape, np.int64)
            for block in _blocks(frame):
                for k, (n, sums) in block_sums(block, centroids).items():
                    count[k] += n
                    total[k] += sums
            used = np.flatnonzero(count)
            yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    sums = (blocks.select("vectors", "low", "high", "total").mapInPandas(add_up, "cluster int, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos")
            .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total")))
    after = centroids.copy()
    for cluster, component, n, total in sums.collect():
        after[cluster, component] = int(total) // n
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64,
                    seed: int = 3) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid, its components.

    ``vectors`` has vec_id and embedding.  Components are rounded down to
    1/``SCALE`` and all arithmetic on them is exact, so the result depends on
    neither the order of the rows nor the number of tasks.  distance is the
    squared distance to the nearest centroid (of equals, the one with the
    smaller number); an inertia is the sum of distances.

    The vectors are laid out once along a Hilbert curve, in blocks with a
    bounding box.  In every round a block is compared only with the centroids
    that its box allows; if that is a single one, its sum is taken as it is.
    What a round brings to the driver is one sum per centroid.

    Vectors take no part if they are null, not of ``components`` numbers, or
    hold a null, a number that is not finite or one beyond ``LARGEST``, whose
    squares 64 bits cannot hold.  A repeated row counts again.  With fewer
    vectors than ``clusters``, each starts a cluster.  Other columns are ignored.
    """
    rows = saved(whole_vectors(vectors, components))
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"))])
    blocks = saved(in_blocks(rows, centroids))
    for _ in range(rounds):
        after = moved(blocks, centroids)
        if (after == centroids).all():
            break
        centroids = after

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, block in zip(frame["ids"], _blocks(frame)):
                cluster, distance = nearest_centroid(block, centroids)
                yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    assigned = saved(blocks.mapInPandas(assign, "vec_id string, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    finals = vectors.sparkSession.createDataFrame(
        [(k, row.tolist()) for k, row in enumerate(centroids)], "cluster int, centroid array<long>")
    # One row per centroid: small enough to send everywhere.
    facts = F.broadcast(sums.crossJoin(sums.agg(F.try_sum("cluster_inertia").alias("inertia"))).join(finals, "cluster"))
    return assigned.join(facts, "cluster").select(
        F.col("vec_id").cast(rows.schema["vec_id"].dataType).alias("vec_id"),
        "cluster", "distance", "cluster_inertia", "inertia", "centroid")
