"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

# The characters that separate words: space and the ASCII controls tab to
# carriage return.  Other Unicode spaces belong to the word they stand in.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows a table may have to be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later uses neither recompute it nor depend on the executor that made it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` (cheap to count) marked for broadcast if it has few rows."""
    few = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(df) if few else df


# Bits of a map of hashes: 2048 pieces of 4 KiB, 8 MiB at most.
MAP_BITS = 2048 * 32768


def hash_map(hashes: DataFrame, name: str) -> DataFrame:
    """(bucket, bits): a bit for every value of the long column ``name``.

    Two values may share a bit, so the map says "maybe" or "surely not".
    """
    slot = map_slot(F.col(name))
    return (hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def map_slot(value: Column) -> Column:
    return F.pmod(value, F.lit(MAP_BITS)) + 1
