"""The operators of this package applied to whole tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per table, and returns one digest row per document, piece,
vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat import format_chats, formatted, loss_text, parsed
from .clustering import cluster_vectors
from .common import read_table, saved
from .divergence import audit_sources
from .exact_dedup import exact_duplicates, squeezed
from .language_id import fit_languages, with_language
from .mixing import mix_sources, word_count
from .near_dedup import near_duplicates
from .neighbours import nearest_vectors
from .packing import pack_documents
from .quality import judge_quality
from .secret_scan import KNOWN_FORMATS, secret_spans, written
from .sharding import assign_shards
from .substring_dedup import remove_repeats

# Near-duplicate fingerprints: words in a shingle, differing bits of a link.
SHINGLE_WORDS, LINK_BITS = 4, 4


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near duplicates it is in."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, LINK_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(squeezed(F.col("text")), 256)
    return exact_duplicates(docs.withColumn("text_sha256", digest), carry=["text_sha256"])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 16 that hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of sources by target weights takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the documents, packed into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations of (conv_id, turn, role, text) and reads back what was said and what is trained."""
    part = F.struct(F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("long").alias("tokens"))
    chats = format_chats(conversations.withColumn("parts", F.array(part))).select(
        "conv_id", formatted(F.col("segments")).alias("chat"), loss_text(F.col("segments")).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("turns", parsed(F.col("chat"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"].isin(*KNOWN_FORMATS))
    return found.select("doc_id", *[count(kind) for kind in KNOWN_FORMATS],
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-word passages of earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it is good enough to keep."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("text")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the wording of every source apart from its language and from other sources."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector out of eight, after ten rounds."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), 8, 10, 64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
