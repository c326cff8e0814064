"""Nearest vectors by multi-index hashing of learned binary codes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

# Vectors that the codes are learned from, at most.
SAMPLE = 10_000
ROUNDS = 20
# Bits of a substring, and thus entries of its table.
PART_BITS = 8
# Share of the sample's nearest vectors that the search radius must reach.
REACH = 0.97
# Vectors indexed by a task, and queries that it answers.
SHARD_ROWS, BLOCK_QUERIES = 8192, 4096

_VALUES = np.arange(1 << PART_BITS, dtype=np.uint8)


class BinaryCode(NamedTuple):
    """A rotation that turns vectors into bits, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as bytes, one substring of the code in each."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _distances(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1)


def learn_code(sample: np.ndarray, total: int, nearest: int) -> BinaryCode:
    """Iterative quantisation: the rotation under which signs lose least.

    The radius is the one within which ``REACH`` of the sample's nearest
    vectors lie.  A sample of a larger table is thinner, so fewer of its
    vectors stand for the ``nearest`` of the whole table.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1], sample.shape[1])))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    code = BinaryCode(centre, rotation, 0)
    codes = code.codes(sample)
    rank = max(1, round(nearest * len(sample) / max(total, 1)))
    reached = []
    for k in range(0, len(sample), max(1, len(sample) // 500)):
        score = sample @ sample[k]
        score[k] = -np.inf
        best = np.argpartition(-score, min(rank, len(score) - 1))[:rank]
        reached.append(_distances(codes[k], codes[best]))
    return code._replace(radius=int(np.quantile(np.concatenate(reached), REACH, method="higher")))


class MultiIndex:
    """A table per substring of the code: from its value to the rows that have it."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        parts = codes.shape[1]
        # Were every substring further away than this, the whole code would
        # be beyond the radius.
        each, more = divmod(radius, parts)
        self.reach = [each if k <= more else each - 1 for k in range(parts)]
        self.rows = [np.argsort(codes[:, k], kind="stable") for k in range(parts)]
        self.starts = [np.searchsorted(codes[r, k], np.arange(257)) for k, r in enumerate(self.rows)]

    def within(self, code: np.ndarray) -> np.ndarray:
        """All rows whose code lies within the radius of ``code``."""
        seen = np.zeros(len(self.codes), bool)
        for k, reach in enumerate(self.reach):
            for value in np.flatnonzero(np.bitwise_count(_VALUES ^ code[k]) <= reach) if reach >= 0 else ():
                seen[self.rows[k][self.starts[k][value]:self.starts[k][value + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[_distances(code, self.codes[rows]) <= self.radius]


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each query.

    ``vectors`` has vec_id and embedding.  Nearness is the inner product in
    double precision; equal scores are ordered by vec_id.  A query is no
    neighbour of itself.  Queries with fewer than ``nearest`` vectors within the
    radius, in the whole table, are compared with all vectors afterwards, so no
    query goes short.

    Codes are learned from a bounded sample; every vector is indexed.  Queries
    meet the index in blocks, each pair of a block and a shard in one task.
    Vectors that are null, zero, not finite or of another length than most
    take no part.  Repeated rows are returned once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("queries")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["embedding"]
    code = learn_code(np.stack(sample.to_list()), sizes["n"], nearest)
    shards = -(-sizes["n"] // SHARD_ROWS)

    def searching(within_radius: bool):
        def search(table: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            if table.empty or queries.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            ids, stored = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_list())
            index = MultiIndex(code.codes(stored), code.radius) if within_radius else None
            asked = np.stack(queries["embedding"].to_list())
            found = []
            for query_id, vector, bits in zip(queries["vec_id"], asked, code.codes(asked)):
                near = index.within(bits) if index else np.arange(len(ids))
                near = near[ids[near] != query_id]
                # Summed per row, so that equal vectors score exactly the same.
                score = (stored[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:nearest]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
            return pd.concat(found)
        return search

    def answers(queries: DataFrame, count: int, within_radius: bool) -> DataFrame:
        """The best vectors of each shard for each query; every block of queries meets every shard."""
        blocks = max(1, -(-count // BLOCK_QUERIES))
        deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        table = stored.select("vec_id", "embedding", deal(shards).alias("shard"), every(blocks).alias("block"))
        asked = queries.select("vec_id", "embedding", deal(blocks).alias("block"), every(shards).alias("shard"))
        return (table.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
                .applyInPandas(searching(within_radius), schema))

    stored = rows.dropDuplicates(["vec_id"])
    queries = rows.where("asks").dropDuplicates(["vec_id"])
    found = saved(answers(queries, sizes["queries"], True))
    enough = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n")).where(F.col("n") >= nearest)
    short = saved(queries.join(enough, "vec_id", "left_anti"))
    left = short.count()
    if left:
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(answers(short, left, False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
