"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

# Places on the ring at which keys and virtual nodes can lie.
RING = 65_536
VIRTUAL_NODES = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, list[int]]]:
    """(place, shards met clockwise from there) for every virtual node in order.

    A node's place depends on its shard and number alone, so one more shard
    leaves all other nodes where they are.
    """
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
            owner.setdefault(int.from_bytes(digest[:4], "big") % RING, shard)
    places = sorted(owner)
    return [(place, list(dict.fromkeys(owner[p] for p in places[k:] + places[:k])))
            for k, place in enumerate(places)]


def _ring_table(spark, nodes: list[tuple[int, list[int]]]) -> DataFrame:
    """(place, node) for every place of the ring: the next node clockwise."""
    here = spark.createDataFrame([(place,) for place, _ in nodes], "node long")
    after = Window.orderBy(F.desc("place"))
    return (spark.range(RING).select(F.col("id").alias("place"))
            .join(F.broadcast(here), F.col("place") == F.col("node"), "left")
            .select("place", F.coalesce(F.min("node").over(after), F.lit(nodes[0][0])).alias("node")))


def _settle(arcs: DataFrame, shards: int, total: int) -> DataFrame:
    """Deal the keys of each arc to shards: (node, from, to, shard, first_slot).

    Each arc offers its keys to the next shard clockwise.  What a full shard
    cannot take goes on to the next one, until all keys have a place.  These
    are sums for a fixed number of arcs, whatever the number of keys.
    """
    room = F.floor(F.lit(total) / shards) + (F.col("shard") < total % shards).cast("long")
    waiting, settled = arcs.withColumn("from", F.lit(0).cast("long")), None
    for turn in range(shards):
        # A few hundred rows at any size of the data: one task spares the shuffles.
        offered = waiting.coalesce(1).withColumn("shard", F.get("route", F.lit(turn)))
        if settled is None:
            offered = offered.withColumn("used", F.lit(0).cast("long"))
        else:
            used = settled.coalesce(1).groupBy("shard").agg(F.sum(F.col("to") - F.col("from")).alias("used"))
            offered = offered.join(F.broadcast(used), "shard", "left").na.fill(0, ["used"])
        ahead = F.sum("keys").over(Window.partitionBy("shard").orderBy("node")) - F.col("keys")
        offered = saved(offered.withColumn("first_slot", F.col("used") + ahead)
                        .withColumn("fit", F.greatest(F.lit(0), F.least("keys", room - F.col("first_slot")))))
        placed = offered.where("fit > 0").select(
            "node", "from", (F.col("from") + F.col("fit")).alias("to"), "shard", "first_slot")
        settled = placed if settled is None else settled.unionByName(placed)
        waiting = offered.where("fit < keys").select(
            "node", (F.col("keys") - F.col("fit")).alias("keys"), "route", (F.col("from") + F.col("fit")).alias("from"))
        if waiting.isEmpty():
            break
    return settled


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with shard (from 0) and slot (position in the shard, gapless from 0).

    A key lies on the ring by its hash and belongs to the next virtual node
    clockwise.  A shard takes at most its even share, so shards differ by one
    row at most; keys that find their shard full continue clockwise.  One
    more shard therefore moves few rows beside those it takes over.

    Rows are shuffled, so pass the columns that are needed, not whole texts.
    Null keys share a place on the ring; repeated keys are placed one by one.
    Columns named place, node, shard or slot are replaced.
    """
    spark = rows.sparkSession
    nodes = ring_nodes(shards, virtual_nodes)
    own = [c for c in rows.columns if c not in ("place", "node", "shard", "slot")]
    keyed = saved(rows.select(*own, F.pmod(F.xxhash64(key), F.lit(RING)).alias("place")))
    here = keyed.groupBy("place").agg(F.count("*").alias("keys"))
    before = F.sum("keys").over(Window.partitionBy("node").orderBy("place")) - F.col("keys")
    ring = saved(_ring_table(spark, nodes).join(here, "place").withColumn("before", before))
    routes = spark.createDataFrame(nodes, "node long, route array<int>")
    arcs = ring.groupBy("node").agg(F.sum("keys").alias("keys")).join(F.broadcast(routes), "node")
    total = ring.agg(F.coalesce(F.sum("keys"), F.lit(0))).first()[0]
    settled = _settle(arcs, shards, total).withColumnRenamed("node", "arc")
    # Both tables have at most as many rows as the ring has places.
    turn = F.row_number().over(Window.partitionBy("place").orderBy(F.xxhash64(key, F.lit(1)), *own)) - 1
    return (keyed.withColumn("turn", turn)
            .join(F.broadcast(ring.select("place", "node", "before")), "place")
            .withColumn("turn", F.col("turn") + F.col("before"))
            .join(F.broadcast(settled), (F.col("node") == F.col("arc")) & (F.col("turn") >= F.col("from"))
                  & (F.col("turn") < F.col("to")))
            .select(*own, "shard", (F.col("first_slot") + F.col("turn") - F.col("from")).alias("slot")))
