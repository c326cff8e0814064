"""Jobs that profile the source tables before they are loaded.

Column profiles turn columns into rows and aggregate these by column name; each
task sends one small row per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codepage import encodable_flags
from ..functions.dates import epoch_millis, midnight, minus_months, month_starts
from ..functions.render import render_value
from .common import FIRST_MONTH, LAST_MONTH, Tables
from .oracle_text import RISK_COLUMNS, latest_order, text_of


def _per_column(df: DataFrame, metrics: dict[str, Callable[[str], Column]], columns: list[str]) -> DataFrame:
    """Aggregate ``metrics`` over the values of every column; one output row per column.

    The columns, all of one type, are turned into rows and aggregated by name,
    which takes one aggregate per metric instead of one per metric and column.
    A table without rows gives zeros.
    """
    found = (df.unpivot([], columns, "of_column", "value").groupBy("of_column")
             .agg(*[fn("value").cast("long").alias(m) for m, fn in metrics.items()], F.lit(True).alias("seen")))
    names = df.sparkSession.createDataFrame([(c, c.lower()) for c in columns], "of_column string, column_name string")
    return names.join(found, "of_column", "left").select(
        "column_name", *[F.when(F.col("seen"), F.col(m)).otherwise(0).alias(m) for m in metrics])


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: nulls, empty strings, the text NULL and padded values."""
    df = Tables(spark, data_dir).risk_results
    # Of other types than text only nulls count, so any text without a finding stands for a value.
    texts = df.select(*[f.name if isinstance(f.dataType, T.StringType) else F.when(F.col(f.name).isNotNull(), "-").alias(f.name)
                        for f in df.schema.fields])
    # Padded: trimming space, tab, CR and LF from both ends changes the value.
    blanks = F.lit(" \t\r\n")
    metrics = {
        "null_count": lambda c: F.count_if(F.col(c).isNull()),
        "empty_count": lambda c: F.count_if(F.col(c) == ""),
        "null_text_count": lambda c: F.count_if(F.col(c) == "NULL"),
        "padded_count": lambda c: F.count_if((F.col(c) != "") & (F.btrim(F.col(c), blanks) != F.col(c))),
    }
    return _per_column(texts, metrics, df.columns)


def value_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: longest rendered value in characters and bytes, total
    bytes and values over 1 KiB."""
    df = Tables(spark, data_dir).risk_results
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(*[render_value(F.col(c), types[c]).alias(c) for c in df.columns])
    metrics = {
        "max_chars": lambda c: F.max(F.char_length(F.col(c))),
        "max_bytes": lambda c: F.max(F.octet_length(F.col(c))),
        "total_bytes": lambda c: F.sum(F.octet_length(F.col(c))),
        "over_1k": lambda c: F.count_if(F.octet_length(F.col(c)) > 1024),
    }
    return _per_column(text, metrics, df.columns)


def delimiter_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source columns whose rendered values hold the delimiter, tabs or line breaks."""
    df = Tables(spark, data_dir).risk_results
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(*[render_value(F.col(c), types[c]).alias(c) for c in df.columns])
    metrics = {
        "with_delimiter": lambda c: F.count_if(F.col(c).contains(",")),
        "with_tab": lambda c: F.count_if(F.col(c).contains("\t")),
        "with_line_break": lambda c: F.count_if(F.col(c).contains("\n") | F.col(c).contains("\r")),
    }
    out = _per_column(text, metrics, df.columns)
    return out.where((F.col("with_delimiter") > 0) | (F.col("with_tab") > 0) |
                     (F.col("with_line_break") > 0))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that occur more than once with every column equal."""
    df = Tables(spark, data_dir).risk_results
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("req_id", "seq_no", "time_stamp", "copies")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source keys with several rows: row count, distinct rows, ties at the latest write.

    Three aggregations on ever coarser keys (whole row, then key and write
    time, then key), each partial before its shuffle.
    """
    df = Tables(spark, data_dir).risk_results
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    at_time = whole.groupBy("req_id", "time_stamp").agg(F.sum("_copies").alias("_n"),
                                                        F.count(F.lit(1)).alias("_d"))
    per_key = at_time.groupBy("req_id").agg(
        F.sum("_n").cast("long").alias("rows"), F.sum("_d").cast("long").alias("distinct_rows"),
        F.max_by("_n", "time_stamp").cast("long").alias("top_ties"))
    return per_key.where(F.col("rows") > 1)


def key_normal_form(col) -> F.Column:
    """A key without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def key_whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys that differ from another only by white space or case."""
    keys = Tables(spark, data_dir).risk_results.select("req_id").distinct() \
        .withColumn("normal", key_normal_form(F.col("req_id")))
    variants = keys.groupBy("normal").agg(F.count(F.lit(1)).alias("variants"))
    return (keys.join(variants, "normal")
                .where((F.col("req_id") != F.col("normal")) | (F.col("variants") > 1))
                .select("req_id", "normal", "variants"))


def _month_bounds() -> list[dt.date]:
    return month_starts(FIRST_MONTH, LAST_MONTH)


def boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose time falls exactly on a monthly window bound."""
    df = Tables(spark, data_dir).risk_results
    bounds = _month_bounds()
    return (df.where(F.col("trn_time").isin(*map(midnight, bounds)))
              .select("req_id", "trn_time",
                      F.date_format("trn_time", "yyyyMMdd").alias("data_date")))


def _window_date(trn_time) -> F.Column:
    """Data date of the monthly window holding ``trn_time`` (null on a bound)."""
    month_start = F.trunc(F.to_date(trn_time), "MM")
    return F.when(trn_time == month_start.cast("timestamp_ntz"), F.lit(None)).otherwise(
        F.add_months(month_start, 1))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly data date: window rows and those written after the date began."""
    df = Tables(spark, data_dir).risk_results
    dates = _month_bounds()
    placed = (df.where((F.col("trn_time") > midnight(minus_months(dates[0], 1))) &
                       (F.col("trn_time") < midnight(dates[-1])))
                .select(_window_date(F.col("trn_time")).alias("_d"), "time_stamp")
                .where(F.col("_d").isNotNull()))
    late = F.col("time_stamp") >= (F.unix_timestamp(F.col("_d").cast("timestamp")) * 1000)
    counts = placed.groupBy("_d").agg(F.count(F.lit(1)).alias("window_rows"),
                                      F.count_if(late).alias("late_rows"))
    schedule = spark.createDataFrame([(d,) for d in dates], "_d date")
    return (schedule.join(counts, "_d", "left")
            .select(F.date_format("_d", "yyyyMMdd").alias("data_date"),
                    F.coalesce("window_rows", F.lit(0)).cast("long").alias("window_rows"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def unencodable_values(spark: SparkSession, data_dir: str, charset: str = "GB2312") -> DataFrame:
    """Text columns holding values the code page cannot encode, with row counts."""
    t = Tables(spark, data_dir)
    frames = []
    for name in ("risk_results", "cust_profiles"):
        df = getattr(t, name)
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        flags = encodable_flags(spark, df, text_cols, charset)
        frames.append(_per_column(flags, {"rows": lambda c: F.count_if(~F.col(c))}, text_cols)
                      .select(F.lit(name).alias("table_name"), "column_name", "rows"))
    out = frames[0].unionByName(frames[1])
    return out.where(F.col("rows") > 0)


def approx_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimates of distinct source keys and distinct stored rows.

    Both inputs feed one aggregation (each side fills its own column), so the
    two estimates come out of a single pass without a join.  A stored row is
    (table, row key); it enters the sketch as one 64-bit hash of the pair,
    whose collisions are negligible next to the stated 2% error.  The
    relative standard deviation is 0.5%, so 2% is a four-sigma bound.
    """
    t = Tables(spark, data_dir)
    src = t.risk_results.select(F.col("req_id").alias("_src"), F.lit(None).cast("long").alias("_store"))
    store = t.stored_cells.select(F.lit(None).cast("string").alias("_src"),
                                  F.xxhash64("table_name", "row_key").alias("_store"))
    both = src.unionByName(store)
    return both.agg(F.approx_count_distinct("_src", 0.005).cast("double").alias("source_keys"),
                    F.approx_count_distinct("_store", 0.005).cast("double").alias("store_keys"))


def approx_distinct_keys_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimates per transaction day of distinct requests and customers."""
    df = Tables(spark, data_dir).risk_results
    return (df.groupBy(F.to_date("trn_time").alias("day"))
              .agg(F.approx_count_distinct("req_id", 0.01).cast("double").alias("requests"),
                   F.approx_count_distinct("cst_no", 0.01).cast("double").alias("customers")))


def incremental_extract_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per request among rows written in October 2019 (by write time)."""
    from ..operators.records import dedup_last

    df = Tables(spark, data_dir).risk_results
    w1, w2 = epoch_millis(dt.date(2019, 10, 1)), epoch_millis(dt.date(2019, 11, 1))
    rows = df.where((F.col("time_stamp") > w1) & (F.col("time_stamp") <= w2))
    return dedup_last(rows, "req_id", ["time_stamp", "seq_no"]).select(*SHOWN)


# Columns shown by jobs that return whole source rows.
SHOWN = ["req_id", "seq_no", "priority", "channel", "trade_time", "time_stamp", "trn_time",
         "open_acc_time", "cst_no", "remark", "status"]


# ---- reference SQL -------------------------------------------------------

def _union(parts):
    return "\nUNION ALL\n".join(parts)


NULL_TOKEN_AUDIT_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {c} = '') AS empty_count, "
       f"count(*) FILTER (WHERE {c} = 'NULL') AS null_text_count, "
       f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) AS padded_count"
       if k == "string" else "0 AS empty_count, 0 AS null_text_count, 0 AS padded_count")
    + " FROM risk_results" for c, k in RISK_COLUMNS])

VALUE_LENGTH_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, max(length({text_of(c, k)})) AS max_chars, "
    f"max(strlen({text_of(c, k)})) AS max_bytes, sum(strlen({text_of(c, k)})) AS total_bytes, "
    f"count(*) FILTER (WHERE strlen({text_of(c, k)}) > 1024) AS over_1k FROM risk_results"
    for c, k in RISK_COLUMNS])

DELIMITER_COLLISION_REPORT_SQL = "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE contains({text_of(c, k)}, ',')) AS with_delimiter, "
    f"count(*) FILTER (WHERE contains({text_of(c, k)}, chr(9))) AS with_tab, "
    f"count(*) FILTER (WHERE contains({text_of(c, k)}, chr(10)) OR contains({text_of(c, k)}, chr(13))) "
    f"AS with_line_break FROM risk_results" for c, k in RISK_COLUMNS]) + \
    ") WHERE with_delimiter > 0 OR with_tab > 0 OR with_line_break > 0"

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT req_id, seq_no, time_stamp, count(*) AS copies FROM risk_results
GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(c for c, _ in RISK_COLUMNS))

DUPLICATE_KEY_REPORT_SQL = f"""
WITH d AS (SELECT {", ".join(c for c, _ in RISK_COLUMNS)}, count(*) AS copies FROM risk_results
           GROUP BY {", ".join(c for c, _ in RISK_COLUMNS)}),
m AS (SELECT req_id, max(time_stamp) AS mt FROM risk_results GROUP BY req_id)
SELECT req_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) FILTER (WHERE time_stamp = mt) AS top_ties
FROM d JOIN m USING (req_id) GROUP BY req_id HAVING sum(copies) > 1
"""

KEY_WHITESPACE_AUDIT_SQL = """
WITH k AS (SELECT DISTINCT req_id, upper(regexp_replace(req_id, '^\\s+|\\s+$', '', 'g')) AS normal FROM risk_results),
v AS (SELECT normal, count(*) AS variants FROM k GROUP BY normal)
SELECT req_id, normal, variants FROM k JOIN v USING (normal) WHERE req_id <> normal OR variants > 1
"""

BOUNDARY_ROWS_SQL = """
SELECT req_id, trn_time, strftime(trn_time, '%Y%m%d') AS data_date FROM risk_results
WHERE trn_time IN (SELECT CAST(d AS TIMESTAMP) FROM range(DATE '2019-07-01', DATE '2020-03-01', INTERVAL 1 MONTH) t(d))
"""

LATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2019-07-01', DATE '2020-03-01', INTERVAL 1 MONTH) t(d))
SELECT strftime(d.d, '%Y%m%d') AS data_date,
       count(r.req_id) AS window_rows,
       count(r.req_id) FILTER (WHERE r.time_stamp >= epoch_ms(CAST(d.d AS TIMESTAMP))) AS late_rows
FROM d LEFT JOIN risk_results r
  ON r.trn_time > CAST(d.d - INTERVAL 1 MONTH AS TIMESTAMP) AND r.trn_time < CAST(d.d AS TIMESTAMP)
GROUP BY d.d
"""

APPROX_DISTINCT_KEYS_PER_DATE_SQL = None

INCREMENTAL_EXTRACT_SINCE_SQL = f"""
SELECT {", ".join(SHOWN)} FROM risk_results
WHERE time_stamp > epoch_ms(TIMESTAMP '2019-10-01') AND time_stamp <= epoch_ms(TIMESTAMP '2019-11-01')
QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {latest_order()}) = 1
"""
