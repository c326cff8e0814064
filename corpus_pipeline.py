"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function).  A function takes (spark, docs, data_dir)
and returns the documents that go on, with the columns of ``documents``; the
last one returns the packed pieces.  ``run`` applies all of them and writes
each result as Parquet, from which the next stage reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import saved
from cellforge.llm.exact_dedup import exact_duplicates
from cellforge.llm.language_id import fit_languages, with_language
from cellforge.llm.mixing import mix_sources
from cellforge.llm.near_dedup import near_duplicates
from cellforge.llm.packing import pack_documents
from cellforge.llm.queries import LINK_BITS, SHINGLE_WORDS
from cellforge.session import new_work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language can be told; those without any letter go.

    The model is fitted on the documents' own labels.  Without a single label
    it predicts nothing and only texts without letters go.
    """
    found = with_language(docs.select(*COLUMNS), fit_languages(docs))
    return found.where("lang_pred is null or lang_pred <> 'und'").select(*COLUMNS)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a lasting number of each row, since a doc_id can be missing or repeated."""
    return saved(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_number")))


def _kept(rows: DataFrame, judged: DataFrame) -> DataFrame:
    return rows.join(judged.where("not kept").select("row_number"), "row_number", "left_anti").select(*COLUMNS)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    rows = _numbered(docs)
    return _kept(rows, exact_duplicates(rows, carry=["row_number"]))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    rows = _numbered(docs)
    return _kept(rows, near_duplicates(rows, SHINGLE_WORDS, LINK_BITS, carry=["row_number"]))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in their target proportions: documents are left out or repeated."""
    mixed = mix_sources(docs.select(*COLUMNS)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", with_known_language),
    ("exact deduplication", without_exact_duplicates),
    ("near deduplication", without_near_duplicates),
    ("source mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents of ``data_dir`` to packed sequences."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(work, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
