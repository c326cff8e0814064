"""Record-level operators: window, keep-last, records to cells and back.

All of them are plain DataFrame transformations built from Spark expressions,
so Catalyst can push the window into the scan and keep code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import midnight, window_bounds
from ..functions.render import NULL_TOKEN, render_value
from ..functions.text import quote_pattern


def window_filter(df: DataFrame, time_col: str, data_date: str | dt.date,
                  months: int | None = None, days: int | None = None,
                  closed: str = "neither") -> DataFrame:
    """Rows whose ``time_col`` lies in the window ending at the data date.

    The window runs from midnight of the data date minus ``months`` calendar
    months (or ``days`` days; one month when neither) to midnight of the data
    date.  ``closed`` says which bounds belong to it: ``neither`` (strict on
    both sides, as the source statements are), ``left``, ``right`` or
    ``both``.  Rows with a null time are never inside.
    """
    begin, end = window_bounds(data_date, months, days)
    t = F.col(time_col)
    lower = t >= midnight(begin) if closed in ("left", "both") else t > midnight(begin)
    upper = t <= midnight(end) if closed in ("right", "both") else t < midnight(end)
    if closed not in ("neither", "left", "right", "both"):
        raise ValueError(f"closed must be neither, left, right or both: {closed!r}")
    return df.where(lower & upper)


def latest_order(df: DataFrame, order_by: list[str]) -> list[Column]:
    """Ordering that puts the record to keep first.

    Greatest ``order_by`` values first, then the greatest row comparing all
    columns in table order; nulls count as smallest.  Exact copies tie, and
    any of them is the same record.
    """
    cols = list(order_by) + [c for c in df.columns if c not in order_by]
    return [F.col(c).desc_nulls_last() for c in cols]


def dedup_last(df: DataFrame, key: str, order_by: list[str], require_key: bool = True) -> DataFrame:
    """Keep one whole record per key: the latest by ``order_by``.

    Records are never mixed: the winner is a row of the input.  Spark plans
    the ``row_number() == 1`` filter as a window group limit on both sides of
    the shuffle, so each map task forwards at most one row per key and a key
    with very many rows does not pile up in one task.  With ``require_key`` a
    null key stops the job (the check is a filter, so it also runs when only
    a count is asked for).
    """
    if require_key:
        df = df.where(F.assert_true(F.col(key).isNotNull(),
                                    F.lit(f"null key in column {key}")).isNull())
    w = Window.partitionBy(key).orderBy(*latest_order(df, order_by))
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .where(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))


def checked_key(col: Column, what: str = "row key") -> Column:
    """The key unchanged; a null or empty key stops the job with an error."""
    return F.when(col.isNull() | (col == ""),
                  F.raise_error(F.lit(f"null or empty {what}"))).otherwise(col)


def to_cells(records: DataFrame, family: str, key: str | None = None,
             qualifiers: dict[str, str] | None = None,
             null_token: str | None = None, extra: list[str] | None = None) -> DataFrame:
    """One cell per non-key column of each record.

    ``qualifiers`` maps source column to qualifier name (default: the column
    name).  Values become text (see ``render_value``); a null gives no cell
    unless ``null_token`` is set, in which case it becomes that text.  Empty
    strings give cells with empty values.  ``extra`` columns ride along.
    """
    key = key or records.columns[0]
    extra = extra or []
    types = {f.name: f.dataType for f in records.schema.fields}
    value_cols = [c for c in records.columns if c != key and c not in extra]
    qualifiers = qualifiers or {c: c for c in value_cols}
    pairs = [F.struct(F.lit(qualifiers[c]).alias("qualifier"),
                      render_value(F.col(c), types[c], null_token).alias("cell_value"))
             for c in value_cols]
    cells = (records
             .select(F.col(key).cast("string").alias("row_key"), *extra,
                     F.explode(F.array(*pairs)).alias("_cell"))
             .select("row_key", F.lit(family).alias("family"),
                     F.col("_cell.qualifier").alias("qualifier"),
                     F.col("_cell.cell_value").alias("cell_value"), *extra))
    if null_token is None:
        cells = cells.where(F.col("cell_value").isNotNull())
    return cells


def cells_to_records(cells: DataFrame, qualifiers: list[str],
                     key: str = "row_key") -> DataFrame:
    """One wide record per row key, one column per qualifier.

    A qualifier without a cell is null; a key whose cells all lie outside
    the list still gives a record.  The pivot values are given, so Spark
    needs no extra pass to find them, and the aggregation is partial on the
    map side.
    """
    return (cells.groupBy(key)
                 .pivot("qualifier", list(qualifiers))
                 .agg(F.first("cell_value", ignorenulls=True)))


def encode_cells(cells: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Row key, family, qualifier and value as bytes, as the store keeps them."""
    return cells.select(*[F.encode(F.col(c), charset).alias(c)
                          for c in ("row_key", "family", "qualifier", "cell_value")])


def export_delimited(df: DataFrame, delimiter: str = ",", columns: list[str] | None = None,
                     null_token: str = NULL_TOKEN, keep: list[str] | None = None,
                     strict: bool = False) -> DataFrame:
    """Each row as one delimited line, the way a database client dump leaves it.

    No header, no quoting and no escaping.  With ``strict`` a value holding
    the delimiter or a line break stops the job instead of shifting fields.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        text = render_value(F.col(c), types[c], null_token)
        if strict and isinstance(types[c], T.StringType):
            bad = text.contains(delimiter) | text.contains("\n") | text.contains("\r")
            text = F.when(bad, F.raise_error(F.lit(
                f"value of {c} holds the delimiter or a line break"))).otherwise(text)
        parts.append(text)
    return df.select(*[F.col(k) for k in (keep or [])],
                     F.concat_ws(delimiter, *parts).alias("line"))


def extract_row_key(lines: DataFrame, delimiter: str, line_col: str = "line") -> DataFrame:
    """Each line with its row key: the text before the first delimiter.

    The whole line is the key when it holds no delimiter; the key is empty
    when the line starts with one.  Nothing is trimmed or case-folded.
    """
    return lines.withColumn("row_key", F.substring_index(F.col(line_col), delimiter, 1))


def is_short_line(problem: Exception) -> bool:
    """Whether a job stopped at a line with too few fields (or, in a load, an empty key)."""
    return re.search(r"fewer than \d+ fields, key ", str(problem)) is not None


def parse_fields(lines: DataFrame, columns: list[str], delimiter: str,
                 line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Name the fields of each line by position.

    Surplus fields are ignored; the text NULL stays text.  A line with fewer
    fields than columns stops the job with an error naming its key.  The
    check is a filter, which Spark evaluates even when only a count of the
    result is asked for.
    """
    n = len(columns)
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    fields = F.split(F.col(line_col), quote_pattern(delimiter), -1)
    key_text = F.substring_index(F.col(line_col), delimiter, 1)
    staged = lines.select(*keep, fields.alias("_fields"), key_text.alias("_key"))
    checked = staged.where(F.assert_true(
        F.size("_fields") >= n,
        F.concat(F.lit(f"line has fewer than {n} fields, key "), F.col("_key"))).isNull())
    return checked.select(*keep, *[F.col("_fields")[i].alias(name) for i, name in enumerate(columns)])
