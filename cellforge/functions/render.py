"""Turn typed values into the text a database client dump would hold.

The target store keeps text only.  Every typed value therefore gets one
canonical rendering, used alike for delimited dumps, for cells and for
comparing the store with its source:

* null becomes the null token (``NULL`` by default);
* decimals keep their scale, negative values with a leading minus;
* timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff`` (always six fractional digits);
* dates as ``yyyy-MM-dd``;
* integers as plain digits; strings unchanged (spaces and case kept).

All of it is built from Spark expressions, so rendering stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layouts of temporal values in dumps and cells.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"
NULL_TOKEN = "NULL"


def render_value(col: Column, dtype: T.DataType, null_token: str | None = NULL_TOKEN) -> Column:
    """Text of one typed column; ``null_token=None`` keeps nulls as nulls."""
    if isinstance(dtype, T.StringType):
        text = col
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, TIMESTAMP_TEXT)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, DATE_TEXT)
    elif isinstance(dtype, T.DecimalType):
        text = col.cast("string")
    elif isinstance(dtype, T.BinaryType):
        text = F.hex(col)
    else:
        text = col.cast("string")
    if null_token is None:
        return text
    return F.coalesce(text, F.lit(null_token))


def render_columns(df: DataFrame, columns: list[str] | None = None,
                   null_token: str | None = NULL_TOKEN,
                   keep: list[str] | None = None) -> DataFrame:
    """Replace ``columns`` (default: all) by their text, keeping the order.

    ``keep`` names further columns passed through untouched (for example a
    row key that must stay exactly as stored).
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [render_value(F.col(c), types[c], null_token).alias(c) for c in columns]
    out += [F.col(c) for c in (keep or []) if c not in columns]
    return df.select(*out)
