"""The load of one table for one data date, and the jobs built on it.

``run_load`` goes from the source (tables given as DataFrames, a database
over JDBC, or dumps already staged) to the table's current cells:

1. resolve the settings for the date: window, SQL, dated paths;
2. run the statement once, keep its rows in the shared folder and stage them
   as delimited lines under the dated input directory (that date only);
3. keep the latest record per key;
4. cut the records into target regions and range-partition them, *then*
   expand them into cells, so the shuffle moves records, not cells;
5. write sorted cell files, one directory per region;
6. move the files into the table as version ``yyyyMMdd`` of the date.

From the extracted rows on, the cells take two shuffles: one for keep-last
and one range partitioning that also orders the output.  Staging takes one.  Every directory
change is prepared next to its target and swapped in at the end; when any
step fails, staging and table stay as they were.
"""

from __future__ import annotations

import dataclasses
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.render import render_value
from ..functions.text import header_text, is_header, quote_pattern, strip_one_cr
from ..operators.records import checked_key, dedup_last, export_delimited
from ..operators.regions import Region, assign_regions
from ..session import new_work_dir
from ..sources import fs
from ..sources.cellfiles import partitions_for, range_partition, write_cell_files
from ..sources.jdbc import is_reachable, jdbc_extract, timestamp_literal_style
from ..sources.staging import LINE_ORDER, scan_staged
from ..sources.store_table import CellTable
from ..spec import LoadSpec, ResolvedLoad, resolve, under_root


# The source row behind a row of the statement's result, where the result alone
# lacks a column of the keep-last order.
SOURCE_ROW = "_source_row"
_SELECT = re.compile(r"^\s*select\s+(?!distinct\b|all\b)", re.IGNORECASE)


@dataclasses.dataclass
class LoadResult:
    table: str
    data_date: str
    version: int
    batch: int
    staging_dir: str | None
    source: str  # tables, database or staged


def _column_for(names: list[str], name: str) -> str | None:
    found = [c for c in names if c.lower() == name.lower()]
    return found[0] if len(found) == 1 else None


def _named_apart(row: T.StructType) -> T.StructType:
    """The type of a joined row, whose columns of the same name get a number from the second on."""
    seen: set[str] = set()
    fields = []
    for field in row.fields:
        name, number = field.name, 1
        while name.lower() in seen:
            number += 1
            name = f"{field.name}_{number}"
        seen.add(name.lower())
        fields.append(T.StructField(name, field.dataType))
    return T.StructType(fields)


def _select_rows(spark: SparkSession, load: ResolvedLoad) -> DataFrame:
    """The statement's rows, with their source row if only that has an order column.

    Where joined tables share a column name, the first table's column counts.
    """
    rows = spark.sql(load.sql)
    missing = [c for c in load.spec.order_by if _column_for(rows.columns, c) is None]
    if not missing or not _SELECT.match(load.sql):
        return rows
    try:
        wider = spark.sql(_SELECT.sub(f"select struct(*) as {SOURCE_ROW}, ", load.sql, count=1))
    except AnalysisException:
        # An aggregate or a union has no single source row; its own columns decide.
        return rows
    kind = _named_apart(wider.schema[SOURCE_ROW].dataType)
    if not any(_column_for(kind.names, c) for c in missing):
        return rows
    return wider.withColumn(SOURCE_ROW, F.col(SOURCE_ROW).cast(kind))


def _database_rows(spark: SparkSession, spec: LoadSpec, sql: str, options: dict[str, str], reads: int) -> DataFrame:
    """The statement's rows from the database, with the order columns that it leaves out.

    These are asked for by name.  A column that the database cannot add, say
    to an aggregate, takes no part in the order.
    """
    selected = jdbc_extract(spark, options, sql, num_partitions=1).columns
    added = []
    for name in spec.order_by:
        if _column_for(selected, name) is None and _SELECT.match(sql):
            wider = _SELECT.sub(f"select {name} as order_{len(added)}, ", sql, count=1)
            try:
                jdbc_extract(spark, options, wider, num_partitions=1)
            except (Py4JJavaError, PySparkException):
                continue
            sql, added = wider, [*added, name]
    rows = jdbc_extract(spark, options, sql, spec.window_column, reads)
    if not added:
        return rows
    source_row = F.struct(*[F.col(f"order_{k}").alias(name) for k, name in enumerate(added)])
    return rows.select(source_row.alias(SOURCE_ROW), *selected)


def run_statement(spark: SparkSession, load: ResolvedLoad, tables: dict[str, DataFrame] | None = None,
                  jdbc_options: dict[str, str] | None = None, jdbc_partitions: int = 4) -> DataFrame:
    """Run the load's statement against its source, as given.

    With ``tables`` it runs in Spark SQL over those DataFrames, registered
    under their names while the statement is resolved, so the window reaches
    the Parquet scan; views of the caller with the same names are put back.
    With ``jdbc_options`` it runs in the database, read in parallel ranges of
    the column that the window is on.  The result may carry ``SOURCE_ROW``.
    """
    spec = load.spec
    if tables is not None:
        hidden = {}
        for name, df in tables.items():
            if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
                hidden[name] = spark.table(name)
            df.createOrReplaceTempView(name)
        try:
            return _select_rows(spark, load)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, view in hidden.items():
                view.createOrReplaceTempView(name)
    if jdbc_options is not None:
        style = timestamp_literal_style(jdbc_options)
        sql = load.sql if style == "date" else resolve(spec, load.data_date, style).sql
        return _database_rows(spark, spec, sql, jdbc_options, jdbc_partitions)
    raise ValueError("give the source tables or JDBC options")


def extract(spark: SparkSession, load: ResolvedLoad, tables: dict[str, DataFrame] | None = None,
            jdbc_options: dict[str, str] | None = None, jdbc_partitions: int = 4,
            latest_only: bool = False) -> DataFrame:
    """The rows of the load's statement; with ``latest_only`` the latest per key."""
    rows = run_statement(spark, load, tables, jdbc_options, jdbc_partitions)
    return latest_records(rows, load.spec) if latest_only else rows.drop(SOURCE_ROW)


@contextmanager
def extracted(spark: SparkSession, load: ResolvedLoad, tables: dict[str, DataFrame] | None = None,
              jdbc_options: dict[str, str] | None = None, jdbc_partitions: int = 4) -> Iterator[DataFrame]:
    """The statement's rows, read from the source once and kept while in use.

    A source can change between two reads, so the staged lines and the cells
    of a load both come from this copy in the shared folder.
    """
    path = new_work_dir(spark, f"extract-{load.spec.table}")
    try:
        run_statement(spark, load, tables, jdbc_options, jdbc_partitions).write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        fs.delete_own(spark, path)


def write_order(rows: DataFrame, spec: LoadSpec) -> list[str]:
    """The columns that tell which of two rows was written later.

    Order columns come from the statement's result or else from its source
    row; those found in neither take no part.
    """
    fields = rows.schema[SOURCE_ROW].dataType.names if SOURCE_ROW in rows.columns else []
    order = []
    for name in spec.order_by:
        column, field = _column_for(rows.columns, name), _column_for(fields, name)
        if column or field:
            order.append(column or f"{SOURCE_ROW}.{field}")
    return order + [SOURCE_ROW] * bool(fields)


def latest_records(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """The latest row of the statement's result per key, its first column."""
    key = next(c for c in rows.columns if c != SOURCE_ROW)
    return dedup_last(rows, key, write_order(rows, spec)).drop(SOURCE_ROW)


def staging_order(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """The extracted rows in keep-last order: earliest first, latest last.

    Staged files then list each key's rows so that the last line (by file,
    then line number) is the record keep-last would pick, and a later load
    from these files agrees with a load from the source.  Rows are dealt to
    files by write order and key; only a source without any write order is
    dealt by whole rows, so that no key fills one file.
    """
    order = write_order(rows, spec)
    columns = [c for c in rows.columns if c != SOURCE_ROW]
    ranges = list(dict.fromkeys([*order, columns[0]] if order else columns))
    ascending = [F.col(c).asc_nulls_first() for c in dict.fromkeys([*ranges, *columns])]
    return (rows.repartitionByRange(partitions_for(rows), *ascending[:len(ranges)])
            .sortWithinPartitions(*ascending).select(*columns))


def staged_lines(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """The extracted rows as delimited lines, in the order to stage them."""
    return export_delimited(staging_order(rows, spec), spec.delimiter, null_token=spec.null_token)


def records_to_cells(records: DataFrame, spec: LoadSpec, null_token: str | None,
                     cols: list[str] | None = None) -> DataFrame:
    """Rendered cells of positional records (column i is qualifier i).

    ``records`` carry the row key as ``_row_key``.  The cells of one record
    come out in ascending qualifier order.
    """
    cols = cols or [c for c in records.columns if c not in ("_row_key", "region_id")]
    if len(cols) != len(spec.columns):
        raise ValueError(f"{spec.table}: the statement gives {len(cols)} columns, "
                         f"the settings name {len(spec.columns)}")
    types = {f.name: f.dataType for f in records.schema.fields}
    pairs = sorted(zip(spec.columns[1:], cols[1:]), key=lambda p: p[0].encode("utf-8"))
    cell_array = F.array(*[
        F.struct(F.lit(q).alias("qualifier"),
                 render_value(F.col(c), types[c], null_token).alias("cell_value"))
        for q, c in pairs])
    extra = [c for c in ("region_id",) if c in records.columns]
    out = (records.select(F.col("_row_key"), *extra, F.explode(cell_array).alias("_c"))
                  .select(F.col("_row_key").alias("row_key"), F.lit(spec.family).alias("family"),
                          F.col("_c.qualifier").alias("qualifier"),
                          F.col("_c.cell_value").alias("cell_value"), *extra))
    if null_token is None:
        out = out.where(F.col("cell_value").isNotNull())
    return out


def build_cells(records: DataFrame, spec: LoadSpec, regions: list[Region],
                null_token: str | None = "NULL", partitions: int | None = None) -> DataFrame:
    """Keyed records -> region-partitioned, sorted cells ready to write."""
    cols = records.columns
    key_text = render_value(F.col(cols[0]), records.schema[cols[0]].dataType, None)
    keyed = records.withColumn("_row_key", checked_key(key_text))
    placed = assign_regions(keyed, regions, key="_row_key")
    placed = range_partition(placed.withColumnRenamed("_row_key", "row_key"), partitions) \
        .withColumnRenamed("row_key", "_row_key")
    return records_to_cells(placed.select(*cols, "_row_key", "region_id"), spec, null_token, cols)


def check_cell_files(spark: SparkSession, files_dir: str, regions: list[Region]) -> None:
    """Stop before loading when written files hold misordered or misplaced cells."""
    from ..sources.cellfiles import validate_cell_files

    report = validate_cell_files(spark, files_dir, regions).agg(
        F.coalesce(F.sum("misordered"), F.lit(0)).alias("misordered"),
        F.coalesce(F.sum("misplaced"), F.lit(0)).alias("misplaced")).first()
    if report.misordered or report.misplaced:
        raise ValueError(f"cell files under {files_dir}: {report.misordered} misordered and "
                         f"{report.misplaced} misplaced cells")


def load_cells(spark: SparkSession, cells: DataFrame, table: CellTable, files_dir: str,
               version: int, replace_loads: bool = True,
               staging: tuple[str, str] | None = None,
               validate_regions: list[Region] | None = None) -> int:
    """Write cell files, optionally check them, then swap in staging (if any)
    and bulk-load them."""
    write_cell_files(cells, files_dir, version=version, repartition=False)
    if validate_regions is not None:
        check_cell_files(spark, files_dir, validate_regions)
    swap = fs.DirectorySwap(spark)
    try:
        if staging is not None:
            swap.replace(*staging)
        batch = table.bulk_load(files_dir, version, replace_loads=replace_loads)
    except Exception:
        swap.rollback()
        raise
    swap.commit()
    return batch


def run_load(spark: SparkSession, spec: LoadSpec, data_date: str, table: CellTable,
             regions: list[Region], tables: dict[str, DataFrame] | None = None,
             jdbc_options: dict[str, str] | None = None, fs_root: str | None = None,
             stage: bool = True, replace_loads: bool = True, validate: bool = False,
             quarantine_path: str | None = None, jdbc_partitions: int = 4) -> LoadResult:
    """Load one table for one data date from its source into ``table``.

    The source is ``tables`` if given, else the database of ``jdbc_options``
    if it can be reached, else the dumps staged for the date.  A database is
    read over ``jdbc_partitions`` connections at most.  Staged dumps are only read; with ``quarantine_path`` their bad lines go there, without
    it a bad line stops the load.

    The statement decides which rows there are.  They are extracted once;
    all of them, copies included, are staged as delimited lines under the
    dated input directory.  The cells are made from the typed rows
    directly (a value may hold the delimiter or a line break, which an
    unquoted dump cannot carry), reduced to the latest row per key, and
    loaded at version ``yyyyMMdd``.  Earlier loads of the same date are
    replaced, so a rerun gives the same table as one clean run.  With
    ``validate`` the cell files are checked (order inside each file, keys
    inside their region) before anything is loaded; the check costs a read
    of the files, so it is off by default.
    """
    if not regions:
        raise ValueError(f"{spec.table}: the target table has no regions")
    if tables is None and (jdbc_options is None or not is_reachable(spark, jdbc_options)):
        if quarantine_path is None:
            return run_load_from_staged(spark, spec, data_date, table, regions, fs_root, replace_loads)
        return load_staged_quarantined(spark, spec, data_date, table, regions, quarantine_path, fs_root)
    load = resolve(spec, data_date)
    staging = None
    with extracted(spark, load, tables, jdbc_options, jdbc_partitions) as rows:
        if stage:
            staged_dir = under_root(load.staging_dir, fs_root)
            staging = (fs.sibling(staged_dir, "incoming"), staged_dir)
        try:
            if staging:
                (staged_lines(rows, spec).select(F.col("line").alias("value"))
                 .write.option("lineSep", "\n").text(staging[0]))
            cells = build_cells(latest_records(rows, spec), spec, regions, null_token=spec.null_token)
            batch = load_cells(spark, cells, table, under_root(load.output_path, fs_root), load.version,
                               replace_loads=replace_loads, staging=staging,
                               validate_regions=regions if validate else None)
        except Exception:
            if staging:
                fs.delete_own(spark, staging[0])
            raise
    return LoadResult(spec.table, load.data_date, load.version, batch,
                      staging[1] if staging else None, "tables" if tables is not None else "database")


def load_tables(spark: SparkSession, specs: dict[str, LoadSpec], data_date: str, store_root: str,
                regions: dict[str, list[Region]], connections: dict[str, dict[str, str]],
                fs_root: str | None = None, quarantine_root: str | None = None,
                jdbc_partitions: int = 4) -> list[dict]:
    """Load every configured table for one data date, each from the source it has.

    ``connections`` holds the JDBC options of the tables that have a
    database.  Returns per table its name, the source used and the batch
    loaded, or the reason why it could not be loaded: wrong settings, no
    regions or nothing staged.  Any other error stops the run.
    """
    report = []
    for name, spec in sorted(specs.items()):
        aside = posixpath.join(quarantine_root, name, data_date) if quarantine_root else None
        entry = {"table": name, "source": None, "batch": None, "reason": None}
        try:
            done = run_load(spark, spec, data_date, CellTable(spark, posixpath.join(store_root, name)),
                            regions.get(name, []), jdbc_options=connections.get(name),
                            fs_root=fs_root, quarantine_path=aside, jdbc_partitions=jdbc_partitions)
            entry |= {"source": done.source, "batch": done.batch}
        except (ValueError, FileNotFoundError) as problem:
            entry["reason"] = str(problem)
        report.append(entry)
    return report


def staged_records(spark: SparkSession, spec: LoadSpec, dated_dir: str,
                   root: str | None = None) -> DataFrame:
    """Keyed, positional records of one staged date, latest line per key.

    Lines lose one trailing carriage return; blank lines and header lines
    (the qualifiers joined by the delimiter, ignoring case) are skipped.  Per
    key the last line of the last file wins.  A winning line with an empty
    key or too few fields stops the job, naming the key.
    """
    lines = scan_staged(spark, dated_dir, header=header_text(list(spec.columns), spec.delimiter),
                        header_ignore_case=True, root=root, numbered=False)
    n = len(spec.columns)
    keyed = lines.select(F.substring_index("line", spec.delimiter, 1).alias("_key"), *LINE_ORDER, "line")
    latest = dedup_last(keyed, "_key", LINE_ORDER)
    fields = F.split(F.col("line"), quote_pattern(spec.delimiter), -1)
    checked = latest.select("_key", fields.alias("_f")).where(
        F.assert_true((F.size("_f") >= n) & (F.col("_key") != ""),
                      F.concat(F.lit(f"{spec.table}: staged line with an empty key or fewer "
                                     f"than {n} fields, key "), F.col("_key"))).isNull())
    return checked.select(*[F.col("_f")[i].alias(f"_c{i}") for i in range(n)])


def run_load_from_staged(spark: SparkSession, spec: LoadSpec, data_date: str, table: CellTable,
                         regions: list[Region], fs_root: str | None = None,
                         replace_loads: bool = True) -> LoadResult:
    """Load one table for one data date from dumps already staged by others.

    The staged files are only read, never changed.  A missing dated input
    directory is an error.
    """
    load = resolve(spec, data_date)
    if not regions:
        raise ValueError(f"{spec.table}: the target table has no regions")
    staged_dir = under_root(load.staging_dir, fs_root)
    records = staged_records(spark, spec, staged_dir, root=fs_root)
    cells = build_cells(records, spec, regions, null_token=spec.null_token)
    files_dir = under_root(load.output_path, fs_root)
    batch = load_cells(spark, cells, table, files_dir, load.version, replace_loads=replace_loads)
    return LoadResult(spec.table, load.data_date, load.version, batch, None, "staged")


def extract_and_stage(spark: SparkSession, spec: LoadSpec, data_date: str,
                      tables: dict[str, DataFrame] | None = None,
                      jdbc_options: dict[str, str] | None = None,
                      fs_root: str | None = None, jdbc_partitions: int = 4) -> str:
    """Extract one date's window, render it as lines and stage them.

    Only that date's directory is replaced, also when the window is empty.
    Returns the dated directory.
    """
    from ..sources.staging import stage_snapshot

    load = resolve(spec, data_date)
    with extracted(spark, load, tables, jdbc_options, jdbc_partitions) as rows:
        return stage_snapshot(staged_lines(rows, spec), under_root(load.staging_dir, fs_root))


def classify_staged(lines: DataFrame, spec: LoadSpec) -> DataFrame:
    """Staged lines with the first reason they cannot be loaded (null if loadable).

    Reasons: ``blank``, ``header`` (the qualifiers joined by the delimiter,
    ignoring case), ``empty_key`` and ``short`` (fewer fields than
    qualifiers).  Surplus fields are allowed.
    """
    line = F.col("line")
    n = len(spec.columns)
    fields = F.split(line, quote_pattern(spec.delimiter), -1)
    key = F.substring_index(line, spec.delimiter, 1)
    reason = (F.when(line == "", F.lit("blank"))
               .when(is_header(line, list(spec.columns), spec.delimiter), F.lit("header"))
               .when(key == "", F.lit("empty_key"))
               .when(F.size(fields) < n, F.lit("short")))
    return lines.withColumn("reason", reason)


def load_staged_quarantined(spark: SparkSession, spec: LoadSpec, data_date: str, table: CellTable,
                            regions: list[Region], quarantine_path: str,
                            fs_root: str | None = None) -> LoadResult:
    """Load a staged date whose dumps hold bad lines, setting those lines aside.

    Blank and header lines are dropped; lines with an empty key or too few
    fields go to ``quarantine_path`` with file, line number and reason; among
    the rest the last line per key (by file path, then line number) is
    loaded at version ``yyyyMMdd``.  The quarantine is written before the
    cells are loaded, so a load never happens without its bad-line record.
    """
    load = resolve(spec, data_date)
    staged_dir = under_root(load.staging_dir, fs_root)
    if not fs.has_files(spark, staged_dir):
        raise FileNotFoundError(f"nothing staged under {staged_dir}")
    from ..sources.staging import read_numbered_lines

    lines = read_numbered_lines(spark, staged_dir, root=fs_root) \
        .withColumn("line", strip_one_cr(F.col("line")))
    classified = classify_staged(lines, spec)
    bad = classified.where(F.col("reason").isin("empty_key", "short"))
    tmp = fs.sibling(quarantine_path, "incoming")
    bad.select("file_path", "line_no", "reason", "line").write.parquet(tmp)
    swap = fs.DirectorySwap(spark)
    swap.replace(tmp, quarantine_path)
    swap.commit()
    good = classified.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "line", F.substring_index("line", spec.delimiter, 1).alias("_key"))
    latest = dedup_last(good, "_key", ["file_path", "line_no"])
    n = len(spec.columns)
    fields = F.split(F.col("line"), quote_pattern(spec.delimiter), -1)
    records = latest.select(fields.alias("_f")).select(
        *[F.col("_f")[i].alias(f"_c{i}") for i in range(n)])
    cells = build_cells(records, spec, regions, null_token=spec.null_token)
    files_dir = under_root(load.output_path, fs_root)
    batch = load_cells(spark, cells, table, files_dir, load.version, replace_loads=True)
    return LoadResult(spec.table, load.data_date, load.version, batch, None, "staged")
