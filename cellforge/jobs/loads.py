"""Load jobs: whole loads of the risk and customer tables into the store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as rec
from ..operators import store as st
from ..operators.regions import Region, assign_regions, order_regions, table_regions
from ..plans import load as plan
from ..sources import cellfiles, encoded, staging
from ..sources.store_table import CellTable
from ..spec import LoadSpec, resolve, spec_problems
from .common import CUSTOMER_TABLE, DATA_DATE, RISK_TABLE, Tables, fresh_table, work_dir
from .source_reports import SHOWN


def source_tables(spark: SparkSession, data_dir: str,
                  statement: str | None = None) -> dict[str, DataFrame]:
    """Tables of a data folder (``<name>.parquet``), by name, for an extract
    statement to select from; with ``statement``, only the tables whose name
    occurs in it as a word."""
    import re

    from ..sources import fs as files

    names = [n[:-len(".parquet")] for n in files.list_names(spark, data_dir) if n.endswith(".parquet")]
    if statement is not None:
        names = [n for n in names if re.search(rf"\b{re.escape(n)}\b", statement, re.IGNORECASE)]
    return {n: spark.read.parquet(os.path.join(data_dir, f"{n}.parquet")) for n in names}


def load_table(spark: SparkSession, data_dir: str, table: str, data_date: str,
               store_root: str | None = None, fs_root: str | None = None,
               validate: bool = False) -> DataFrame:
    """Load ``table`` for ``data_date`` (``yyyyMMdd``) from the tables of a folder.

    The table's settings come from ``load_specs`` and its regions from
    ``region_bounds`` in the same folder; the extract statement runs over
    the folder's tables.  The target lives under ``store_root`` (default: a
    fresh folder under the session's shared folder, started from the
    folder's ``stored_cells`` rows of that table); staging and cell files
    resolve under ``fs_root``.  Returns the table's current cells.
    """
    t = Tables(spark, data_dir)
    specs = t.specs()
    if table not in specs:
        raise ValueError(f"no load settings for table {table}")
    regions = t.regions(table)
    work = fs_root or work_dir(spark, f"load-{table}")
    if store_root is None:
        target = fresh_table(spark, work, t, table, regions)
    else:
        target = CellTable(spark, os.path.join(store_root, table))
    plan.run_load(spark, specs[table], data_date, target, regions,
                  tables=source_tables(spark, data_dir, specs[table].statement), fs_root=work,
                  validate=validate)
    return target.current()


def run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly load of the risk results for 20191101 into the existing store.

    Settings come from ``load_specs``; the window's rows are staged, reduced
    to the latest row per request, written as region-aligned cell files and
    upserted at version 20191101 into the table as the store holds it.
    Returns the table's current cells.
    """
    return load_table(spark, data_dir, RISK_TABLE, DATA_DATE)


# Current cells of the risk table after the 20191101 load: stored entries
# (copies once) merged with the window's latest rows as text cells.
RUN_LOAD_SQL = """
WITH w AS (
  SELECT * FROM risk_results
  WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
), latest AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1
), cells AS (
  SELECT req_id AS row_key, 'f' AS family, qualifier, cell_value,
         CAST(20191101 AS BIGINT) AS version, 1 AS batch
  FROM (SELECT req_id, {rendered} FROM latest)
  UNPIVOT (cell_value FOR qualifier IN ({qualifiers}))
), entries AS (
  SELECT row_key, family, qualifier, cell_value, version, 0 AS batch
  FROM stored_cells WHERE table_name = 'txn_risk'
  UNION ALL SELECT * FROM cells
)
SELECT row_key, family, qualifier, version, cell_value FROM entries
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, batch DESC) = 1
"""


# ---- operator jobs over the source tables --------------------------------


def window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows inside the one-month window ending at 20191101 (strict bounds)."""
    t = Tables(spark, data_dir)
    return rec.window_filter(t.risk_results, "trn_time", DATA_DATE, months=1).select(*SHOWN)


def dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row of every request (by write time, then sequence, then whole row)."""
    t = Tables(spark, data_dir)
    return rec.dedup_last(t.risk_results, "req_id", ["time_stamp", "seq_no"]).select(*SHOWN)


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk row as one comma-delimited dump line."""
    t = Tables(spark, data_dir)
    return rec.export_delimited(t.risk_results, ",", keep=["req_id"])


def customer_cells(t: Tables) -> DataFrame:
    """Cells of the customer master: family info, upper-case qualifiers, no cell for null."""
    profiles = t.cust_profiles
    names = {c: c.upper() for c in profiles.columns[1:]}
    return rec.to_cells(profiles, "info", key="cst_no", qualifiers=names)


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master as cells of family info."""
    return customer_cells(Tables(spark, data_dir))


def encode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master's cells as UTF-8 bytes."""
    return rec.encode_cells(customer_cells(Tables(spark, data_dir)))


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage risk lines for two dates, restage one, and read both back.

    First every risk row is staged at 20191101 and the window of 20191201 at
    20191201; then 20191101 is staged again with its own window only.  The
    restaged date holds exactly its window, the other date is untouched.
    """
    t = Tables(spark, data_dir)
    root = os.path.join(work_dir(spark, "stage_snapshot"), "hinput")
    rows = t.risk_results

    def lines(df):
        return rec.export_delimited(df, ",")

    first = os.path.join(root, RISK_TABLE, "20191101")
    second = os.path.join(root, RISK_TABLE, "20191201")
    staging.stage_snapshot(lines(rows), first)
    staging.stage_snapshot(lines(rec.window_filter(rows, "trn_time", "20191201", months=1)), second)
    staging.stage_snapshot(lines(rec.window_filter(rows, "trn_time", "20191101", months=1)), first)
    return staging.read_staged_dates(spark, {"20191101": first, "20191201": second})


def extract_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 20191101 window of the risk table and stage it as lines.

    Returns the staged window rows: request id as stored and its line.
    """
    t = Tables(spark, data_dir)
    spec = t.specs()[RISK_TABLE]
    work = work_dir(spark, "extract_and_stage")
    tables = {"risk_results": t.risk_results}
    plan.extract_and_stage(spark, spec, DATA_DATE, tables=tables, fs_root=work)
    load = resolve(spec, DATA_DATE)
    raw = plan.extract(spark, load, tables)
    return rec.export_delimited(raw, spec.delimiter, keep=[raw.columns[0]]) \
        .withColumnRenamed(raw.columns[0], "req_id")


def _month_load_cells(t: Tables, spark: SparkSession):
    spec = t.specs()[RISK_TABLE]
    regions = t.regions(RISK_TABLE)
    load = resolve(spec, DATA_DATE)
    records = plan.extract(spark, load, {"risk_results": t.risk_results}, latest_only=True)
    return plan.build_cells(records, spec, regions), regions, load


def write_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20191101 load's cells as region files and read them back."""
    t = Tables(spark, data_dir)
    cells, _regions, load = _month_load_cells(t, spark)
    path = os.path.join(work_dir(spark, "write_cell_files"), "hdata", RISK_TABLE, DATA_DATE)
    cellfiles.write_cell_files(cells, path, version=load.version, repartition=False)
    return cellfiles.read_cell_files(spark, path).select(
        "row_key", "family", "qualifier", "cell_value", "region_id")


def validate_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20191101 load's cell files, then check them region by region."""
    t = Tables(spark, data_dir)
    cells, regions, load = _month_load_cells(t, spark)
    path = os.path.join(work_dir(spark, "validate_cell_files"), "hdata", RISK_TABLE, DATA_DATE)
    cellfiles.write_cell_files(cells, path, version=load.version, repartition=False)
    return cellfiles.validate_cell_files(spark, path, regions).select(
        "region_id", "cells", "min_key", "max_key", "misordered", "misplaced")


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer master's cells at version 20191201 into the customer table."""
    t = Tables(spark, data_dir)
    regions = t.regions(CUSTOMER_TABLE)
    work = work_dir(spark, "bulk_load")
    table = fresh_table(spark, work, t, CUSTOMER_TABLE, regions)
    cells = assign_regions(customer_cells(t), regions)
    files = os.path.join(work, "hdata", CUSTOMER_TABLE, "20191201")
    cellfiles.write_cell_files(cells, files, version=20191201)
    table.bulk_load(files, 20191201)
    return table.current()


def changed_cells_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master's cells that would change the customer table."""
    t = Tables(spark, data_dir)
    current = st.current_cells(t.stored_entries(CUSTOMER_TABLE))
    return st.changed_cells(customer_cells(t), current)


def backfill_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the risk table for every month from 20190701 to 20200201, newest first.

    Each date stages its own window, writes its own cell files and is upserted
    at its own version; a failing date stops the series with the dates before
    it loaded.  The newer data date wins whatever the order of loading.
    """
    from ..functions.dates import date_key, month_starts

    t = Tables(spark, data_dir)
    spec = t.specs()[RISK_TABLE]
    regions = t.regions(RISK_TABLE)
    work = work_dir(spark, "backfill_load_dates")
    table = fresh_table(spark, work, t, RISK_TABLE, regions)
    dates = [date_key(d) for d in month_starts("20190701", "20200201")]
    for day in sorted(dates, reverse=True):
        plan.run_load(spark, spec, day, table, regions,
                      tables={"risk_results": t.risk_results}, fs_root=work)
    return table.current()


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured table's load for 20191101; report loaded or failed.

    A table fails when its settings set both month and day or when its target
    has no regions; it then loads nothing, and the others go on.  Any other
    error is a fault of the run, not of the settings, and stops it.
    """
    t = Tables(spark, data_dir)
    bounds = t.region_bounds
    work = work_dir(spark, "load_all_tables")
    sources = {"risk_results": t.risk_results, "cust_profiles": t.cust_profiles}
    results = []
    for name, spec in sorted(t.specs().items()):
        regions = table_regions(bounds, name)
        if {"month_and_day", "no_regions"} & set(spec_problems(spec, len(regions))):
            results.append((name, "failed", 0))
            continue
        table = CellTable(spark, os.path.join(work, "store", name))
        result = plan.run_load(spark, spec, DATA_DATE, table, regions, tables=sources, fs_root=work)
        loaded = table.entries().where(F.col("batch") == result.batch).count()
        results.append((name, "loaded", loaded))
    return spark.createDataFrame(results, "table_name string, status string, cells_loaded long")


def run_load_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted results with their customer's name into an empty table.

    The statement joins two tables, filters by status, renames the key and
    has its window on the time of the result.
    """
    t = Tables(spark, data_dir)
    spec = LoadSpec(
        table="risk_hits", family="h", columns=("RID", "NAME", "AMOUNT", "JUDGED", "WRITTEN"), months=1,
        order_by=("written",), statement="""
            select r.req_id as rid, c.cst_name as name, r.trn_amt as amount, r.acc_rst_time as judged,
                   r.time_stamp as written
            from risk_results r left join cust_profiles c on r.cst_no = c.cst_no
            where r.status = '2' and r.acc_rst_time > date_begin and r.acc_rst_time < date_end""")
    work = work_dir(spark, "run_load_by_statement")
    table = CellTable(spark, os.path.join(work, "store", spec.table))
    plan.run_load(spark, spec, DATA_DATE, table, order_regions([Region(0, "", "")]),
                  tables={"risk_results": t.risk_results, "cust_profiles": t.cust_profiles}, fs_root=work)
    return table.current()


RUN_LOAD_BY_STATEMENT_SQL = """
WITH hits AS (
  SELECT r.req_id, c.cst_name, r.trn_amt, r.acc_rst_time, r.time_stamp
  FROM risk_results r LEFT JOIN cust_profiles c ON r.cst_no = c.cst_no
  WHERE r.status = '2' AND r.acc_rst_time > TIMESTAMP '2019-10-01' AND r.acc_rst_time < TIMESTAMP '2019-11-01'
  QUALIFY row_number() OVER (PARTITION BY r.req_id ORDER BY r.time_stamp DESC NULLS LAST, c.cst_name DESC NULLS LAST,
                             r.trn_amt DESC NULLS LAST, r.acc_rst_time DESC NULLS LAST) = 1
)
SELECT req_id AS row_key, 'h' AS family, qualifier, CAST(20191101 AS BIGINT) AS version, cell_value
FROM (SELECT req_id, coalesce(cst_name, 'NULL') AS "NAME", coalesce(CAST(trn_amt AS VARCHAR), 'NULL') AS "AMOUNT",
             coalesce(strftime(acc_rst_time, '%Y-%m-%d %H:%M:%S.%f'), 'NULL') AS "JUDGED",
             coalesce(CAST(time_stamp AS VARCHAR), 'NULL') AS "WRITTEN" FROM hits)
UNPIVOT (cell_value FOR qualifier IN ("NAME", "AMOUNT", "JUDGED", "WRITTEN"))
"""


def run_load_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven-day, ';'-delimited daily configuration for 20191101 into an empty table."""
    t = Tables(spark, data_dir)
    name = "txn_risk_daily"
    spec = t.specs()[name]
    regions = t.regions(name)
    work = work_dir(spark, "run_load_daily_window")
    table = CellTable(spark, os.path.join(work, "store", name))
    plan.run_load(spark, spec, DATA_DATE, table, regions,
                  tables={"risk_results": t.risk_results}, fs_root=work)
    return table.current()


def export_table_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the customer master as quoted GB2312 text and read it back."""
    t = Tables(spark, data_dir)
    profiles = t.cust_profiles
    path = os.path.join(work_dir(spark, "export_table_encoded"), "export", "cust_profiles")
    encoded.export_table_encoded(profiles, path, "GB2312")
    return encoded.read_table_encoded(spark, path, profiles.schema, "GB2312")


# ---- reference SQL -------------------------------------------------------

_SHOWN = ", ".join(SHOWN)

WINDOW_FILTER_SQL = f"""
SELECT {_SHOWN} FROM risk_results
WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
"""

DEDUP_LAST_SQL = """
SELECT {shown} FROM risk_results
QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1
"""

EXPORT_DELIMITED_SQL = """
SELECT req_id, concat_ws(',', {all_text}) AS line FROM risk_results
"""

CUSTOMER_CELLS_SQL = """
SELECT cst_no AS row_key, 'info' AS family, qualifier, cell_value
FROM (SELECT cst_no, {customer_text} FROM cust_profiles)
UNPIVOT (cell_value FOR qualifier IN ({customer_qualifiers}))
"""

ENCODE_CELLS_SQL = """
SELECT encode(row_key) AS row_key, encode(family) AS family, encode(qualifier) AS qualifier,
       encode(cell_value) AS cell_value FROM ({customer_cells})
"""

STAGE_SNAPSHOT_SQL = """
WITH l AS (
  SELECT '20191101' AS data_date, concat_ws(',', {all_text}) AS line FROM risk_results
  WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
  UNION ALL
  SELECT '20191201', concat_ws(',', {all_text}) FROM risk_results
  WHERE trn_time > TIMESTAMP '2019-11-01' AND trn_time < TIMESTAMP '2019-12-01')
SELECT data_date, unnest(string_split(line, chr(10))) AS line FROM l
"""

EXTRACT_AND_STAGE_SQL = """
SELECT req_id, concat_ws(',', {all_text}) AS line FROM risk_results
WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
"""

_MONTH_CELLS_SQL = """
WITH latest AS (
  SELECT * FROM risk_results
  WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1),
cells AS (
  SELECT req_id AS row_key, 'f' AS family, qualifier, cell_value
  FROM (SELECT req_id, {rendered} FROM latest)
  UNPIVOT (cell_value FOR qualifier IN ({qualifiers}))),
placed AS (
  SELECT c.*, b.region_id FROM cells c JOIN region_bounds b ON b.table_name = 'txn_risk'
   AND (b.start_key = '' OR c.row_key >= b.start_key) AND (b.end_key = '' OR c.row_key < b.end_key))
"""

WRITE_CELL_FILES_SQL = _MONTH_CELLS_SQL + """
SELECT row_key, family, qualifier, cell_value, region_id FROM placed
"""

VALIDATE_CELL_FILES_SQL = _MONTH_CELLS_SQL + """
SELECT region_id, count(*) AS cells, min(row_key) AS min_key, max(row_key) AS max_key,
       0 AS misordered, 0 AS misplaced FROM placed GROUP BY region_id
"""

BULK_LOAD_SQL = """
WITH e AS (
  SELECT row_key, family, qualifier, version, cell_value, 0 AS batch FROM stored_cells
  WHERE table_name = 'cst_info'
  UNION ALL
  SELECT row_key, family, qualifier, 20191201, cell_value, 1 FROM ({customer_cells}))
SELECT row_key, family, qualifier, version, cell_value FROM e
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, batch DESC) = 1
"""

CHANGED_CELLS_TO_LOAD_SQL = """
WITH cur AS (
  SELECT * FROM stored_cells WHERE table_name = 'cst_info'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1)
SELECT l.* FROM ({customer_cells}) l
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.row_key = l.row_key AND c.family = l.family
                  AND c.qualifier = l.qualifier AND c.cell_value = l.cell_value)
"""

BACKFILL_LOAD_DATES_SQL = """
WITH d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2019-07-01', DATE '2020-03-01', INTERVAL 1 MONTH) t(d)),
latest AS (
  SELECT r.*, CAST(strftime(d.d, '%Y%m%d') AS BIGINT) AS v FROM risk_results r JOIN d
    ON r.trn_time > CAST(d.d - INTERVAL 1 MONTH AS TIMESTAMP) AND r.trn_time < CAST(d.d AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY v, req_id ORDER BY {order}) = 1),
cells AS (
  SELECT req_id AS row_key, 'f' AS family, qualifier, cell_value, v AS version, 1 AS batch
  FROM (SELECT req_id, v, {rendered} FROM latest)
  UNPIVOT (cell_value FOR qualifier IN ({qualifiers}))),
e AS (
  SELECT row_key, family, qualifier, cell_value, version, 0 AS batch FROM stored_cells
  WHERE table_name = 'txn_risk' UNION ALL SELECT * FROM cells)
SELECT row_key, family, qualifier, version, cell_value FROM e
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, batch DESC) = 1
"""

LOAD_ALL_TABLES_SQL = """
SELECT 'txn_risk' AS table_name, 'loaded' AS status, count(DISTINCT req_id) * 67 AS cells_loaded
FROM risk_results WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'
UNION ALL
SELECT 'txn_risk_daily', 'loaded', count(DISTINCT req_id) * 5
FROM risk_results WHERE trn_time > TIMESTAMP '2019-10-25' AND trn_time < TIMESTAMP '2019-11-01'
UNION ALL
SELECT 'cst_info', 'loaded', count(DISTINCT cst_no) * 10 FROM cust_profiles
UNION ALL
SELECT 'txn_risk_archive', 'failed', 0
"""

RUN_LOAD_DAILY_WINDOW_SQL = """
WITH latest AS (
  SELECT * FROM risk_results
  WHERE trn_time > TIMESTAMP '2019-10-25' AND trn_time < TIMESTAMP '2019-11-01'
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1)
SELECT req_id AS row_key, 'd' AS family, qualifier, CAST(20191101 AS BIGINT) AS version, cell_value
FROM (SELECT req_id, COALESCE(cst_no, 'NULL') AS CST_NO, COALESCE(CAST(trn_amt AS VARCHAR), 'NULL') AS TRN_AMT,
             COALESCE(strftime(trn_time, '%Y-%m-%d %H:%M:%S.%f'), 'NULL') AS TRN_TIME,
             COALESCE(status, 'NULL') AS STATUS, COALESCE(is_risk, 'NULL') AS IS_RISK FROM latest)
UNPIVOT (cell_value FOR qualifier IN (CST_NO, TRN_AMT, TRN_TIME, STATUS, IS_RISK))
"""

EXPORT_TABLE_ENCODED_SQL = "SELECT * FROM cust_profiles"


def load_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of the 20191101 risk load: cell files written, their bytes and cells.

    Reads back only file metadata and one column, to show how evenly the
    range partitioning spread each region over files.
    """
    t = Tables(spark, data_dir)
    cells, _regions, load = _month_load_cells(t, spark)
    path = os.path.join(work_dir(spark, "load_file_sizes"), "hdata", RISK_TABLE, DATA_DATE)
    cellfiles.write_cell_files(cells, path, version=load.version, repartition=False)
    return cellfiles.file_report(spark, path)
