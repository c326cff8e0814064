"""Code-page checks for encoded dumps.

Spark's ``encode`` fails on a character the code page lacks, which is what an
encoded export must do.  To *find* such values without failing, the check
below builds the expression with the replacing error action and compares the
round trip with the original: a value is encodable exactly when encoding and
decoding gives it back.  A literal ``?`` in the source survives the round trip,
so it never counts as a replacement.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_ACTION = "spark.sql.legacy.codingErrorAction"
_CHARSETS = "spark.sql.legacy.javaCharsets"


@contextmanager
def _conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def with_text(files, charset: str = "GB2312", content: str = "content"):
    """``files`` with the ``encoding`` of their bytes and the ``text`` these hold.

    Bytes that are well-formed UTF-8 throughout are UTF-8; others are in
    ``charset`` if that code page assigns every code.  The rest is
    ``unknown`` and has no text.  A leading byte order mark is not text.
    """
    raw = F.col(content)
    plain = raw.cast("string")
    with _conf(files.sparkSession, _CHARSETS, "true"), _conf(files.sparkSession, _ACTION, "true"):
        paged = F.decode(raw, charset)
        encoding = (F.when(F.is_valid_utf8(plain), "UTF-8")
                    .when(F.encode(paged, charset) == raw, charset).otherwise("unknown"))
        text = (F.when(F.col("encoding") == "UTF-8", F.regexp_replace(plain, "^\\uFEFF", ""))
                .when(F.col("encoding") == charset, paged))
        out = files.withColumn("encoding", encoding).withColumn("text", text)
        out.schema  # analyse now, while the replacing action is in force
    return out


def encodable_flags(spark: SparkSession, df, columns: list[str], charset: str):
    """``df`` with one boolean ``<column>`` per text column: can it be encoded.

    The settings are only in force while the expressions are analysed, which
    fixes the error action inside them; the session is left as it was.
    """
    with _conf(spark, _CHARSETS, "true"), _conf(spark, _ACTION, "true"):
        out = df.select(*[
            (F.col(c).isNull() |
             (F.decode(F.encode(F.col(c), charset), charset) == F.col(c))).alias(c)
            for c in columns])
        out.schema  # analyse now, while the replacing action is in force
    return out

