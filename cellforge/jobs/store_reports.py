"""Jobs that read the versioned store: current state, history and profiles.

The store's entries are (table_name, row_key, family, qualifier, version,
cell_value).  Exact copies of an entry count once.  A cell's current value is
its highest version's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import records as rec
from ..operators import store as st
from ..operators.regions import in_key_range, region_of, table_regions
from ..sources.store_table import CellTable
from .common import CUSTOMER_TABLE, RISK_TABLE, Tables, fresh_table, work_dir

ENTRY = ["table_name", "row_key", "family", "qualifier", "version", "cell_value"]
CELL = st.TABLE_CELL


def _entries(t: Tables) -> DataFrame:
    return t.stored_cells.select(*ENTRY)


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of every cell of every table in the store."""
    return st.current_cells(_entries(Tables(spark, data_dir))).select(*ENTRY)


CURRENT_CELLS_SQL = """
SELECT table_name, row_key, family, qualifier, version, cell_value FROM stored_cells
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                           ORDER BY version DESC) = 1
"""


def cells_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it stood at version 20191001."""
    return st.cells_as_of(_entries(Tables(spark, data_dir)), 20191001).select(*ENTRY)


CELLS_AS_OF_VERSION_SQL = """
SELECT table_name, row_key, family, qualifier, version, cell_value FROM stored_cells
WHERE version <= 20191001
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                           ORDER BY version DESC) = 1
"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose value differs between versions 20190901 and 20191101."""
    return st.version_diff(_entries(Tables(spark, data_dir)), 20190901, 20191101)


VERSION_DIFF_SQL = """
WITH o AS (
  SELECT table_name, row_key, family, qualifier, cell_value FROM stored_cells WHERE version <= 20190901
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
), n AS (
  SELECT table_name, row_key, family, qualifier, cell_value FROM stored_cells WHERE version <= 20191101
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
)
SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.row_key, o.row_key) AS row_key,
       coalesce(n.family, o.family) AS family, coalesce(n.qualifier, o.qualifier) AS qualifier,
       CASE WHEN o.row_key IS NULL THEN 'added' WHEN n.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.cell_value AS old_value, n.cell_value AS new_value
FROM o FULL JOIN n USING (table_name, row_key, family, qualifier)
WHERE o.row_key IS NULL OR n.row_key IS NULL OR o.cell_value <> n.cell_value
"""


def changed_rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with entries newer than version 20191101, for incremental readers."""
    entries = _entries(Tables(spark, data_dir)).where(F.col("version") > F.lit(20191101))
    per_entry = entries.groupBy("table_name", "row_key", "family", "qualifier", "version").count()
    return (per_entry.groupBy("table_name", "row_key")
                     .agg(F.count(F.lit(1)).alias("new_versions"),
                          F.max("version").alias("max_version")))


CHANGED_ROWS_SINCE_SQL = """
SELECT table_name, row_key, count(*) AS new_versions, max(version) AS max_version
FROM (SELECT DISTINCT table_name, row_key, family, qualifier, version FROM stored_cells WHERE version > 20191101)
GROUP BY table_name, row_key
"""


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys, cells and cell versions of every table in the store.

    A chain of aggregations, each on a coarser key, instead of several
    distinct counts over the raw entries: every step is partial on the map
    side and shrinks the data for the next.
    """
    entries = _entries(Tables(spark, data_dir))
    versions = entries.groupBy(*CELL, "version").agg(F.lit(1).alias("_one"))
    cells = versions.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_versions"))
    rows = cells.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("_cells"),
                                                      F.sum("_versions").alias("_versions"))
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_keys"),
                                          F.sum("_cells").cast("long").alias("cells"),
                                          F.sum("_versions").cast("long").alias("versions"))


TABLE_ROW_COUNT_SQL = """
SELECT table_name, count(DISTINCT row_key) AS row_keys,
       count(DISTINCT (row_key, family, qualifier)) AS cells,
       count(DISTINCT (row_key, family, qualifier, version)) AS versions
FROM stored_cells GROUP BY table_name
"""


def hot_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the 10 rows with the most stored entries.

    The rank filter becomes a window group limit applied before the shuffle
    too, so each task forwards at most 10 rows per table.
    """
    entries = _entries(Tables(spark, data_dir)).dropDuplicates()
    per_row = entries.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("versions"))
    w = Window.partitionBy("table_name").orderBy(F.col("versions").desc(), F.col("row_key"))
    return (per_row.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= 10)
                   .select("table_name", "row_key", "versions", "rank"))


HOT_ROW_KEYS_SQL = """
SELECT table_name, row_key, versions, CAST(rank AS INTEGER) AS rank FROM (
  SELECT table_name, row_key, count(*) AS versions,
         row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, row_key) AS rank
  FROM (SELECT DISTINCT * FROM stored_cells) GROUP BY table_name, row_key
) WHERE rank <= 10
"""


def qualifier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sparse each column of the store is.

    Per (table, family, qualifier): the rows holding a current cell, their
    share of the table's rows, and how many carry a value other than '' or
    the text NULL.
    """
    cur = st.current_cells(_entries(Tables(spark, data_dir)))
    per_col = cur.groupBy("table_name", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows_with_cell"),
        F.count_if(~F.col("cell_value").isin("", "NULL")).alias("non_empty"))
    per_table = cur.select("table_name", "row_key").distinct() \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per table: a small side by construction.
    return (per_col.join(F.broadcast(per_table), "table_name")
                   .select("table_name", "family", "qualifier", "rows_with_cell",
                           (F.col("rows_with_cell") / F.col("_rows")).alias("fill_ratio"),
                           "non_empty"))


QUALIFIER_FILL_RATE_SQL = """
WITH cur AS (
  SELECT * FROM stored_cells
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
), rows AS (SELECT table_name, count(DISTINCT row_key) AS n FROM stored_cells GROUP BY table_name)
SELECT table_name, family, qualifier, count(*) AS rows_with_cell, count(*) / any_value(n) AS fill_ratio,
       count(*) FILTER (WHERE cell_value NOT IN ('', 'NULL')) AS non_empty
FROM cur JOIN rows USING (table_name) GROUP BY table_name, family, qualifier
"""


def version_kind(version) -> F.Column:
    """'data_date' for a valid yyyyMMdd, 'wall_clock' for epoch milliseconds, else 'other'."""
    text = version.cast("string")
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd"))
    is_date = (F.length(text) == 8) & text.rlike("^[0-9]{8}$") & parsed.isNotNull() & \
        (F.date_format(parsed, "yyyyMMdd") == text)
    return (F.when(is_date, F.lit("data_date"))
             .when(version >= F.lit(10 ** 12), F.lit("wall_clock"))
             .otherwise(F.lit("other")))


def version_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per table and version kind: data dates, wall-clock stamps, other."""
    entries = _entries(Tables(spark, data_dir)).dropDuplicates()
    kinds = entries.withColumn("kind", version_kind(F.col("version")))
    per_cell = kinds.groupBy("table_name", "kind", "row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("_entries"), F.min("version").alias("_min"),
        F.max("version").alias("_max"))
    return per_cell.groupBy("table_name", "kind").agg(
        F.sum("_entries").cast("long").alias("entries"), F.count(F.lit(1)).alias("cells"),
        F.min("_min").alias("min_version"), F.max("_max").alias("max_version"))


VERSION_UNIT_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT * FROM stored_cells),
k AS (
  SELECT *, CASE
    WHEN regexp_full_match(CAST(version AS VARCHAR), '[0-9]{8}')
         AND try_strptime(CAST(version AS VARCHAR), '%Y%m%d') IS NOT NULL
         AND strftime(try_strptime(CAST(version AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(version AS VARCHAR)
      THEN 'data_date'
    WHEN version >= 1000000000000 THEN 'wall_clock' ELSE 'other' END AS kind
  FROM e)
SELECT table_name, kind, count(*) AS entries, count(DISTINCT (row_key, family, qualifier)) AS cells,
       min(version) AS min_version, max(version) AS max_version
FROM k GROUP BY table_name, kind
"""


def store_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries whose family or qualifier the table's settings do not name."""
    t = Tables(spark, data_dir)
    entries = _entries(t).dropDuplicates()
    specs = t.load_specs.select(
        "table_name", F.col("family").alias("_family"),
        F.slice("qualifiers", 2, 1 << 20).alias("_quals"), F.lit(True).alias("_known"))
    # The settings table has one row per configured table.
    joined = entries.join(F.broadcast(specs), "table_name", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_table"))
               .when(F.col("family") != F.col("_family"), F.lit("family"))
               .when(~F.array_contains("_quals", F.col("qualifier")), F.lit("qualifier")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .groupBy("table_name", "family", "qualifier", "reason")
                  .agg(F.count(F.lit(1)).alias("entries")))


STORE_SCHEMA_DRIFT_SQL = """
WITH e AS (SELECT DISTINCT * FROM stored_cells),
j AS (
  SELECT e.*, s.table_name AS known, s.family AS sfam, s.qualifiers[2:] AS quals
  FROM e LEFT JOIN load_specs s USING (table_name)),
r AS (
  SELECT *, CASE WHEN known IS NULL THEN 'unknown_table'
                 WHEN family <> sfam THEN 'family'
                 WHEN NOT list_contains(quals, qualifier) THEN 'qualifier' END AS reason FROM j)
SELECT table_name, family, qualifier, reason, count(*) AS entries FROM r
WHERE reason IS NOT NULL GROUP BY table_name, family, qualifier, reason
"""


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the risk table with 'RQ00000000100' <= row key < 'RQ00000000500'."""
    entries = _entries(Tables(spark, data_dir)).where(
        (F.col("table_name") == RISK_TABLE) &
        in_key_range(F.col("row_key"), "RQ00000000100", "RQ00000000500"))
    return st.current_cells(entries).select(*ENTRY)


KEY_RANGE_SCAN_SQL = """
SELECT table_name, row_key, family, qualifier, version, cell_value FROM stored_cells
WHERE table_name = 'txn_risk' AND row_key >= 'RQ00000000100' AND row_key < 'RQ00000000500'
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
"""


def row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of every request of customer C0000000007.

    The key batch is joined to the entries before the newest version is
    picked, so only the looked-up rows are ranked.  The batch is data (one
    customer may own a large share of all requests), so the join strategy is
    left to the adaptive planner, which broadcasts it only when it is small.
    """
    t = Tables(spark, data_dir)
    keys = (t.risk_results.where(F.col("cst_no") == "C0000000007")
            .select(F.col("req_id").alias("row_key")).distinct())
    entries = _entries(t).where(F.col("table_name") == RISK_TABLE).join(keys, "row_key", "left_semi")
    return st.current_cells(entries).select(*ENTRY)


ROW_LOOKUP_SQL = """
SELECT table_name, row_key, family, qualifier, version, cell_value FROM stored_cells
WHERE table_name = 'txn_risk' AND row_key IN (SELECT req_id FROM risk_results WHERE cst_no = 'C0000000007')
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
"""


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table's current cells pivoted back into wide records."""
    t = Tables(spark, data_dir)
    spec = t.specs()[CUSTOMER_TABLE]
    entries = _entries(t).where((F.col("table_name") == CUSTOMER_TABLE) &
                                (F.col("family") == spec.family))
    cur = st.current_cells(entries)
    return rec.cells_to_records(cur, list(spec.qualifiers))


CELLS_TO_RECORDS_SQL = """
WITH cur AS (
  SELECT * FROM stored_cells WHERE table_name = 'cst_info' AND family = 'info'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1)
SELECT row_key,
  max(cell_value) FILTER (WHERE qualifier = 'CST_NAME') AS CST_NAME,
  max(cell_value) FILTER (WHERE qualifier = 'CTF_TYPE') AS CTF_TYPE,
  max(cell_value) FILTER (WHERE qualifier = 'CTF_NO') AS CTF_NO,
  max(cell_value) FILTER (WHERE qualifier = 'PHONE_NO') AS PHONE_NO,
  max(cell_value) FILTER (WHERE qualifier = 'AREA') AS AREA,
  max(cell_value) FILTER (WHERE qualifier = 'PROVINCE') AS PROVINCE,
  max(cell_value) FILTER (WHERE qualifier = 'OPEN_ACC_TIME') AS OPEN_ACC_TIME,
  max(cell_value) FILTER (WHERE qualifier = 'CORE_CST_NO') AS CORE_CST_NO,
  max(cell_value) FILTER (WHERE qualifier = 'CST_STATUS') AS CST_STATUS,
  max(cell_value) FILTER (WHERE qualifier = 'UPDATED_AT') AS UPDATED_AT
FROM cur GROUP BY row_key
"""


def _store_tables(spark: SparkSession, t: Tables, work: str) -> dict[str, CellTable]:
    """The store's tables, each brought into its own versioned table."""
    names = [r.table_name for r in t.stored_cells.select("table_name").distinct().collect()]
    out = {}
    for name in names:
        table = CellTable(spark, os.path.join(work, "store", name))
        table.create(t.stored_entries(name))
        out[name] = table
    return out


def _all_entries(tables: dict[str, CellTable]) -> DataFrame:
    frames = [tb.entries().withColumn("table_name", F.lit(name)) for name, tb in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every table of the store keeping the 2 newest versions per cell.

    Each table is rewritten next to itself and swapped in, so readers see the
    old or the compacted table, never a mix.  Returns the compacted entries.
    """
    t = Tables(spark, data_dir)
    tables = _store_tables(spark, t, work_dir(spark, "compact_versions"))
    for table in tables.values():
        kept = st.newest_entries(table.entries(), 2, ["row_key", "family", "qualifier"])
        table.rewrite(kept)
    return _all_entries(tables).select(*ENTRY)


COMPACT_VERSIONS_SQL = """
SELECT table_name, row_key, family, qualifier, version, cell_value
FROM (SELECT DISTINCT * FROM stored_cells)
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) <= 2
"""


def rollback_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the 20191101 load of the risk table; return its current cells."""
    t = Tables(spark, data_dir)
    table = fresh_table(spark, work_dir(spark, "rollback_version"), t, RISK_TABLE, None)
    table.drop_version(20191101)
    return table.current()


ROLLBACK_VERSION_SQL = """
SELECT row_key, family, qualifier, version, cell_value FROM stored_cells
WHERE table_name = 'txn_risk' AND version <> 20191101
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""


def region_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cells and bytes each region of each target table holds now."""
    t = Tables(spark, data_dir)
    names = [r.table_name for r in t.region_bounds.select("table_name").distinct().collect()]
    regions = {n: table_regions(t.region_bounds, n) for n in names}
    cur = st.current_cells(_entries(t).where(F.col("table_name").isin(names)))
    rid = F.lit(None).cast("int")
    for n in names:
        rid = F.when(F.col("table_name") == n, region_of(F.col("row_key"), regions[n])).otherwise(rid)
    size = sum(F.octet_length(F.col(c)) for c in ("row_key", "family", "qualifier", "cell_value"))
    per_row = (cur.withColumn("region_id", rid)
                  .groupBy("table_name", "region_id", "row_key")
                  .agg(F.count(F.lit(1)).alias("_cells"), F.sum(size).alias("_bytes")))
    per_region = per_row.groupBy("table_name", "region_id").agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("_cells").cast("long").alias("cells"),
        F.sum("_bytes").cast("long").alias("bytes"))
    # Every region, also the empty ones (one small row per region).
    all_regions = t.region_bounds.select("table_name", "region_id")
    return (F.broadcast(all_regions).join(per_region, ["table_name", "region_id"], "left")
            .select("table_name", "region_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("row_keys", "cells", "bytes")]))


REGION_LOAD_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM stored_cells
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) = 1
), placed AS (
  SELECT b.table_name, b.region_id, c.row_key,
         octet_length(encode(c.row_key)) + octet_length(encode(c.family))
         + octet_length(encode(c.qualifier)) + octet_length(encode(c.cell_value)) AS bytes
  FROM cur c JOIN region_bounds b ON c.table_name = b.table_name
   AND (b.start_key = '' OR c.row_key >= b.start_key) AND (b.end_key = '' OR c.row_key < b.end_key)
)
SELECT b.table_name, b.region_id, count(DISTINCT p.row_key) AS row_keys, count(p.row_key) AS cells,
       coalesce(sum(p.bytes), 0) AS bytes
FROM region_bounds b LEFT JOIN placed p USING (table_name, region_id)
GROUP BY b.table_name, b.region_id
"""


def reconcile_store_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the risk table: keys compared, missing and different cells.

    The source is reduced to its latest row per request and rendered as
    text; the store's current cells of family f are gathered into one map
    per row (at most one entry per qualifier).  Records and maps are joined
    on the row key before anything is expanded, and one aggregation then
    counts, per qualifier, missing and differing cells over the keys both
    sides hold.
    """
    from ..functions.render import render_value

    t = Tables(spark, data_dir)
    spec = t.specs()[RISK_TABLE]
    source = rec.dedup_last(t.risk_results, "req_id", list(spec.order_by))
    types = {f.name: f.dataType for f in source.schema.fields}
    columns = source.columns[1:]
    texts = source.select(F.col("req_id").alias("row_key"),
                          *[render_value(F.col(c), types[c]).alias(c) for c in columns])
    cur = st.current_cells(_entries(t).where((F.col("table_name") == RISK_TABLE) &
                                              (F.col("family") == spec.family)))
    stored = cur.groupBy("row_key").agg(F.map_from_entries(
        F.collect_list(F.struct("qualifier", "cell_value"))).alias("_m"))
    both = texts.join(stored, "row_key")
    aggs = [F.count(F.lit(1)).alias("_keys")]
    for i, c in enumerate(columns):
        held = F.try_element_at(F.col("_m"), F.lit(c.upper()))
        aggs.append(F.count_if(held.isNull()).alias(f"_{i}_missing"))
        aggs.append(F.count_if(held.isNotNull() & (held != F.col(c))).alias(f"_{i}_mismatched"))
    wide = both.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c.upper()).alias("qualifier"),
                              F.col("_keys").alias("keys_compared"),
                              F.col(f"_{i}_missing").alias("missing_in_store"),
                              F.col(f"_{i}_mismatched").alias("mismatched"))
                     for i, c in enumerate(columns)])
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


RECONCILE_STORE_WITH_SOURCE_SQL = """
WITH latest AS (
  SELECT * FROM risk_results QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1),
src AS (
  SELECT req_id AS row_key, qualifier, cell_value FROM (SELECT req_id, {rendered} FROM latest)
  UNPIVOT (cell_value FOR qualifier IN ({qualifiers}))),
cur AS (
  SELECT row_key, qualifier, cell_value FROM stored_cells WHERE table_name = 'txn_risk' AND family = 'f'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1),
k AS (SELECT DISTINCT row_key FROM cur WHERE row_key IN (SELECT req_id FROM latest))
SELECT s.qualifier, count(*) AS keys_compared,
       count(*) FILTER (WHERE c.row_key IS NULL) AS missing_in_store,
       count(*) FILTER (WHERE c.row_key IS NOT NULL AND c.cell_value <> s.cell_value) AS mismatched
FROM src s JOIN k USING (row_key) LEFT JOIN cur c ON c.row_key = s.row_key AND c.qualifier = s.qualifier
GROUP BY s.qualifier
"""
