"""Operators over versioned cells.

A store entry is (row key, family, qualifier, version) -> value, with an
optional ``table_name`` in front when several tables are read together.  A
*cell* is the entry without its version; its current value is the entry
with the highest version.  When two loads wrote the same cell at the same
version, the later load (higher ``batch``) wins.

Keys, families and qualifiers compare exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
TABLE_CELL = ["table_name"] + CELL


def cell_columns(entries: DataFrame) -> list[str]:
    return TABLE_CELL if "table_name" in entries.columns else CELL


def _newest_first(entries: DataFrame):
    order = [F.col("version").desc()]
    if "batch" in entries.columns:
        order.append(F.col("batch").desc())
    return order


def current_cells(entries: DataFrame, cell: list[str] | None = None) -> DataFrame:
    """The newest entry of every cell.

    Exact copies need no removal here: they carry the same version and value.
    The ``row_number() == 1`` filter becomes a window group limit that also
    runs before the shuffle, so each map task sends at most one entry per
    cell, however many versions a hot cell has.
    """
    cell = cell or cell_columns(entries)
    w = Window.partitionBy(*cell).orderBy(*_newest_first(entries))
    return (entries.withColumn("_rank", F.row_number().over(w))
                   .where(F.col("_rank") == 1).drop("_rank"))


def cells_as_of(entries: DataFrame, version: int, cell: list[str] | None = None) -> DataFrame:
    """The store as it stood at ``version``: newest entry not newer than it."""
    return current_cells(entries.where(F.col("version") <= F.lit(version)), cell)


def newest_entries(entries: DataFrame, keep: int, cell: list[str] | None = None) -> DataFrame:
    """The ``keep`` newest distinct versions of every cell (compaction)."""
    cell = cell or cell_columns(entries)
    distinct = entries.dropDuplicates(cell + ["version"]) if "batch" not in entries.columns \
        else current_cells(entries, cell + ["version"])
    w = Window.partitionBy(*cell).orderBy(F.col("version").desc())
    return (distinct.withColumn("_rank", F.row_number().over(w))
                    .where(F.col("_rank") <= keep).drop("_rank"))


def without_version(entries: DataFrame, version: int) -> DataFrame:
    """Every entry except those written at ``version`` (a rollback)."""
    return entries.where(F.col("version") != F.lit(version))


def version_diff(entries: DataFrame, old: int, new: int,
                 cell: list[str] | None = None) -> DataFrame:
    """Cells whose value as of ``old`` differs from their value as of ``new``.

    One aggregation computes both states: per cell, the value at the greatest
    version not above each bound.  ``change`` is ``added``, ``removed`` or
    ``changed``; equal text at a new version is no change.
    """
    cell = cell or cell_columns(entries)
    v, val = F.col("version"), F.col("cell_value")
    at_old = F.when(v <= old, F.struct(v.alias("v"), val.alias("x")))
    at_new = F.when(v <= new, F.struct(v.alias("v"), val.alias("x")))
    states = (entries.where(v <= F.lit(max(old, new)))
                     .groupBy(*cell)
                     .agg(F.max(at_old)["x"].alias("old_value"),
                          F.max(at_old)["v"].alias("_old_v"),
                          F.max(at_new)["x"].alias("new_value"),
                          F.max(at_new)["v"].alias("_new_v")))
    change = (F.when(F.col("_old_v").isNull(), F.lit("added"))
               .when(F.col("_new_v").isNull(), F.lit("removed"))
               .otherwise(F.lit("changed")))
    differs = (F.col("_old_v").isNull() != F.col("_new_v").isNull()) | \
              (F.col("old_value") != F.col("new_value"))
    return (states.where(differs)
                  .select(*cell, change.alias("change"), "old_value", "new_value"))


def merge_load(existing: DataFrame, load: DataFrame, version: int) -> DataFrame:
    """Current cells after upserting ``load`` at ``version`` into ``existing``.

    The load wins against an existing entry of the same cell and version
    (it is the later write); a higher existing version still wins.
    """
    cell = cell_columns(existing)
    old = existing.select(*cell, "version", "cell_value", F.lit(0).alias("_load"))
    new = load.select(*cell, F.lit(version).cast("long").alias("version"),
                      "cell_value", F.lit(1).alias("_load"))
    w = Window.partitionBy(*cell).orderBy(F.col("version").desc(), F.col("_load").desc())
    return (old.unionByName(new)
               .withColumn("_rank", F.row_number().over(w))
               .where(F.col("_rank") == 1).drop("_rank", "_load"))


def changed_cells(load: DataFrame, current: DataFrame) -> DataFrame:
    """Cells of a load that would change the table's current state.

    A cell is skipped when its current value is already the same text.  An
    anti join on (cell, value) keeps exactly the new and the different ones.
    """
    cell = cell_columns(load)
    return load.join(current.select(*cell, "cell_value"), on=cell + ["cell_value"],
                     how="left_anti")


# Versions from here on are epoch milliseconds.
WALL_CLOCK = 10 ** 12
DAY_MS = 86_400_000


def version_time(version: Column) -> Column:
    """The epoch milliseconds a version stands for, null if it has no time.

    A data date is its midnight in UTC.
    """
    day = F.unix_date(F.try_to_date(version.cast("string"), "yyyyMMdd")).cast("long")
    return (F.when(version >= WALL_CLOCK, version)
             .when(version.between(10_000_000, 99_999_999), day * DAY_MS))


def cells_at_time(entries: DataFrame, epoch_ms: int, cell: list[str] | None = None) -> DataFrame:
    """Per cell the entry with the latest time not after ``epoch_ms``.

    Data dates and wall-clock versions are compared by the time they stand
    for; of two with the same time, the greater version is read.
    """
    timed = entries.withColumn("_time", version_time(F.col("version"))).where(F.col("_time") <= epoch_ms)
    w = Window.partitionBy(*(cell or cell_columns(entries))).orderBy(F.desc("_time"), *_newest_first(entries))
    return timed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "_time")


def restamp_wall_clock(entries: DataFrame, cell: list[str] | None = None) -> DataFrame:
    """Entries with wall-clock versions turned into the data date of their day in UTC.

    Where several entries of a cell then share a version, the one whose
    version was greatest stays.
    """
    day = F.date_from_unix_date(F.floor(F.col("version") / DAY_MS).cast("int"))
    dated = (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")
    stamped = entries.withColumn("_dated", F.when(F.col("version") >= WALL_CLOCK, dated).otherwise(F.col("version")))
    w = Window.partitionBy(*(cell or cell_columns(entries)), "_dated").orderBy(*_newest_first(entries))
    return (stamped.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .withColumn("version", F.col("_dated")).drop("_rank", "_dated"))


def mirror_cells(entries: DataFrame, cells: DataFrame, version: int) -> DataFrame:
    """A table's entries once it holds exactly ``cells``.

    A cell whose current value is already right keeps its entries.  Any other
    is replaced by one entry at ``version``, and cells that are not among
    ``cells`` go with all their versions.
    """
    same = current_cells(entries, CELL).select(*CELL, "cell_value").join(cells, [*CELL, "cell_value"], "left_semi")
    kept = entries.join(same.select(*CELL), CELL, "left_semi")
    new = cells.join(same, CELL, "left_anti").withColumn("version", F.lit(version).cast("long"))
    return kept.unionByName(new, allowMissingColumns=True)


def record_history(entries: DataFrame, qualifiers: list[str]) -> DataFrame:
    """Whole records with their period: row_key, valid_from, valid_to and a column per qualifier.

    A record holds per qualifier the value of the highest version so far, null
    before the first.  It begins at the row's first version and at each later
    one that changes a value; ``valid_to`` is where the next one begins, null
    for the last.  Versions are data dates (see ``restamp_wall_clock``), with one
    entry per cell and version, so a row has at most one record per day.
    """
    row = Window.partitionBy("row_key").orderBy("version")
    names = list(qualifiers)
    states = (entries.where(F.col("qualifier").isin(names))
              .groupBy("row_key", "version").pivot("qualifier", names).agg(F.first("cell_value", ignorenulls=True))
              .select("row_key", "version", *[F.last(F.col(f"`{q}`"), True).over(row).alias(q) for q in names])
              .withColumn("_state", F.struct(*[F.col(f"`{q}`") for q in names])))
    return (states.withColumn("_previous", F.lag("_state").over(row))
            .where(~F.col("_state").eqNullSafe(F.col("_previous")))
            .select("row_key", F.col("version").alias("valid_from"), F.lead("version").over(row).alias("valid_to"),
                    *[F.col(f"`{q}`") for q in names]))
