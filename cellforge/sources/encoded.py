"""Quoted, delimited dumps in a code page such as GB2312.

A whole table is written as comma-delimited text in the code page.  Every
string stands in double quotes with inner quotes doubled, so delimiters, quotes
and line breaks inside it survive; null is an empty field without quotes, which
keeps it apart from the empty string.  The reader maps the unquoted empty field
back to null through a marker built from NUL characters; a text value equal to
that marker would read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.render import TIMESTAMP_TEXT
from . import fs

_CSV = {
    "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": TIMESTAMP_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT, "lineSep": "\n",
}


def quoted_line(df: DataFrame) -> Column:
    """A row of ``df`` as one line of the dump."""
    fields = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.date_format(value, TIMESTAMP_TEXT)
        fields.append(F.coalesce(value.cast("string"), F.lit("")))
    return F.concat_ws(",", *fields)


def export_table_encoded(df: DataFrame, path: str, encoding: str = "GB2312") -> str:
    """Replace ``path`` with the table dumped as quoted text in ``encoding``.

    All lines are encoded once before any is written: a character that the code
    page lacks stops the job and leaves nothing behind.
    """
    spark = df.sparkSession
    # The bytes pass through the text writer as they are.
    lines = df.select(F.encode(quoted_line(df), encoding).alias("value"))
    lines.agg(F.sum(F.octet_length("value"))).collect()
    tmp = fs.sibling(path, "incoming")
    try:
        lines.select(F.col("value").cast("string")).write.option("lineSep", "\n").text(tmp)
    except Exception:
        fs.delete_own(spark, tmp)
        raise
    swap = fs.DirectorySwap(spark)
    try:
        swap.replace(tmp, path)
    except Exception:
        swap.rollback()
        raise
    swap.commit()
    return path


# What the reader takes an unquoted empty field for.
_NULL_MARK = "\u0000null\u0000"


def read_table_encoded(spark: SparkSession, path: str, schema: T.StructType | str,
                       encoding: str = "GB2312") -> DataFrame:
    """Read a dump written by ``export_table_encoded`` back with its schema."""
    opts = dict(_CSV)
    opts["nullValue"] = _NULL_MARK
    opts["emptyValue"] = ""
    return (spark.read.options(**opts).option("encoding", encoding)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))
