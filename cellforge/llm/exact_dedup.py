"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, hash_map, map_slot, saved

# Characters of a text that its prefix hash covers.
PREFIX = 64


def squeezed(text: Column) -> Column:
    """A text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.get(F.transform(F.sequence(F.lit(0), F.lit(7)),
                                        lambda k: (F.floor(byte / F.pow(F.lit(2), k)) % 2) == 1),
                            (position % 8).cast("int")), F.lit(False))


def exact_duplicates(docs: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the columns in ``carry``.

    Texts are equal if they are identical without their white space; null
    counts as empty.  Of equal texts the one with the most characters stays,
    then the smallest doc_id (null last); of a repeated row one copy stays.

    Documents are grouped by length, then by a hash of their first characters.
    Only those that still share a group have their whole text hashed
    (SHA-256).  Which groups are shared is sent to all tasks as a bit map of
    at most 8 MiB, so no text is ever shuffled.  With very many groups the map
    lets more documents through to the full hash, never fewer.
    """
    text = squeezed(F.col("text"))
    length, prefix = F.length(text), F.xxhash64(F.left(text, F.lit(PREFIX)))
    groups = docs.groupBy(length.alias("length"), prefix.alias("prefix")).count().where("count > 1")
    shared = saved(hash_map(groups.select(F.xxhash64("length", "prefix").alias("group")), "group"))
    slot = map_slot(F.xxhash64("length", "prefix"))
    rows = saved(
        docs.select("doc_id", *carry, F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                    text.alias("squeezed"), length.alias("length"), prefix.alias("prefix"),
                    F.monotonically_increasing_id().alias("row"))
        .join(F.broadcast(shared), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
        .withColumn("key", F.when(_is_set(F.col("bits"), F.bitmap_bit_position(slot)), F.sha2("squeezed", 256))
                    .otherwise(F.concat(F.lit("alone "), F.col("row").cast("string"))))
        .select("doc_id", *carry, "chars", "row", "key"))
    first = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    stays = rows.groupBy("key").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return rows.join(stays, "key").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), *carry)
