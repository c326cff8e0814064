"""The versioned target table on disk.

A table is a directory of Parquet cell files laid out as
``files=<f>/batch=<b>/region_id=<r>/part-*.parquet`` holding
``row_key, family, qualifier, cell_value, version``:

* ``version`` is the cell version, by default the load's data date; it is a
  column, not a directory, because versions stamped by a wall clock are as
  many as the writes;
* ``batch`` orders loads: 0 holds entries brought in from elsewhere (an
  existing store or a compaction), every load adds the next number, and at an
  equal version the higher batch is the later write;
* ``region_id`` is the target region the files were cut for;
* ``files`` keeps what one change wrote apart from everything older.

Small numbered lists, ``_live-<n>``, name the batches that make up the table;
the highest number counts.  A change writes or moves its files into a new
directory first and then adds the next list, which appears in one rename.  A
reader therefore sees the table before or after a change, never between, and
files that it has begun to read stay where they are.  ``rewrite_together``
changes several tables in one such step.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.regions import Region, region_of
from ..operators.store import current_cells
from . import fs

TABLE_SCHEMA = ("row_key string, family string, qualifier string, cell_value string, "
                "version long, batch long, region_id int")
FILE_COLUMNS = ["row_key", "family", "qualifier", "cell_value", "version"]


LIVE = "_live-"


class Batch(NamedTuple):
    """A live batch: its directory below the table and, for a load, its version."""

    files: str
    version: int | None = None


class CellTable:
    """One versioned table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # reading -------------------------------------------------------------
    def _lists(self) -> list[str]:
        return sorted(n for n in fs.list_names(self.spark, self.path) if n.startswith(LIVE))

    def live(self) -> dict[int, Batch]:
        """The batches that make up the table now."""
        lists = self._lists()
        if not lists:
            return {}
        found = json.loads(fs.read_text(self.spark, posixpath.join(self.path, lists[-1])))
        if "mark" in found:
            found = found["after" if fs.exists(self.spark, found["mark"]) else "before"]
        return {int(number): Batch(*batch) for number, batch in found.items()}

    def entries(self) -> DataFrame:
        """Every stored entry (one row per cell version and load)."""
        dirs = [posixpath.join(self.path, b.files) for b in self.live().values()]
        dirs = [d for d in dirs if fs.has_files(self.spark, d)]
        if not dirs:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return (self.spark.read.schema(TABLE_SCHEMA).option("basePath", self.path).parquet(*dirs)
                .drop("files"))

    def current(self) -> DataFrame:
        """The newest value of every cell."""
        cur = current_cells(self.entries(), ["row_key", "family", "qualifier"])
        return cur.select("row_key", "family", "qualifier", "version", "cell_value")

    def scan(self, start: str | None, stop: str | None,
             regions: list[Region] | None = None) -> DataFrame:
        """Current cells with ``start <= row_key < stop`` (empty bound: unbounded).

        With the table's regions, only the region directories overlapping the
        range are read (partition pruning); the key bounds also reach the
        Parquet scan, so row groups outside the range are skipped.
        """
        from ..operators.regions import in_key_range

        entries = self.entries()
        if regions:
            wanted = [r.region_id for r in regions
                      if (not stop or r.start_key == "" or r.start_key < stop)
                      and (not start or r.end_key == "" or r.end_key > start)]
            entries = entries.where(F.col("region_id").isin(wanted))
        entries = entries.where(in_key_range(F.col("row_key"), start, stop))
        cur = current_cells(entries, ["row_key", "family", "qualifier"])
        return cur.select("row_key", "family", "qualifier", "version", "cell_value")

    def load_batches(self, version: int) -> list[int]:
        """Batches written by loads (not the base) at ``version``."""
        return sorted(n for n, b in self.live().items() if n > 0 and b.version == int(version))

    # writing -------------------------------------------------------------
    @contextmanager
    def _writer(self):
        """Hold the table's single-writer lock for one change.

        The lock is a hidden file created atomically; a second writer fails
        at once instead of undoing the first one's change.  A lock left by a crashed
        writer names the table and must be removed by hand.
        """
        fs.mkdirs(self.spark, self.path)
        lock = posixpath.join(self.path, "_writer_lock")
        if not fs.create_new(self.spark, lock):
            raise RuntimeError(f"another writer holds {lock}")
        try:
            yield
        finally:
            fs.delete_file_own(self.spark, lock)

    def _publish(self, batches: dict[int, Batch], mark: str | None = None) -> None:
        """Make ``batches`` the table, in one step: now, or once the file ``mark`` exists."""
        lists = self._lists()
        number = int(lists[-1][len(LIVE):]) + 1 if lists else 1
        content = {"mark": mark, "before": self.live(), "after": batches} if mark else batches
        fs.write_text(self.spark, posixpath.join(self.path, f"{LIVE}{number:010d}"), json.dumps(content))

    def _write(self, entries: DataFrame, regions: list[Region] | None = None,
               dedupe: bool = False) -> dict[int, Batch]:
        """Write entries into a new directory, region by region and key-sorted.

        Entries without a batch go to the base.  Returns the batches written.

        The entries are range-partitioned on (region, key, family, qualifier);
        that partitioning already groups exact copies, so removing them with
        ``dedupe`` needs no second shuffle.
        """
        from .cellfiles import partitions_for

        region = region_of(F.col("row_key"), regions) if regions else F.lit(0)
        if "region_id" in entries.columns:
            region = F.coalesce(F.col("region_id"), region)
        batch = F.coalesce(F.col("batch"), F.lit(0)) if "batch" in entries.columns else F.lit(0)
        parts = ["batch", "region_id"]
        rows = entries.select(*[F.col(c) for c in FILE_COLUMNS[:-1]], batch.cast("long").alias("batch"),
                              F.col("version").cast("long").alias("version"),
                              F.coalesce(region, F.lit(0)).cast("int").alias("region_id"))
        data = rows.repartitionByRange(partitions_for(rows), *parts, "row_key", "family", "qualifier")
        if dedupe:
            data = data.dropDuplicates()
        data = data.sortWithinPartitions(*parts, "row_key", "family", "qualifier", "version")
        files = self._new_files()
        data.write.partitionBy(*parts).parquet(posixpath.join(self.path, files))
        return {int(name.split("=", 1)[1]): Batch(f"{files}/{name}")
                for name in fs.list_dirs(self.spark, posixpath.join(self.path, files)) if name.startswith("batch=")}

    @staticmethod
    def _new_files() -> str:
        return f"files=f{uuid.uuid4().hex[:12]}"

    def create(self, entries: DataFrame, regions: list[Region] | None = None) -> "CellTable":
        """Start the table from existing entries (row_key, family, qualifier,
        version, cell_value), kept as the base batch 0.  Exact copies are
        written once.
        """
        if self.live():
            raise FileExistsError(f"table {self.path} already holds data")
        with self._writer():
            self._publish(self._write(entries.select(*FILE_COLUMNS), regions, dedupe=True))
        return self

    def bulk_load(self, files_dir: str, version: int, replace_loads: bool = False) -> int:
        """Move a cell-file directory (written with ``version``) into the table.

        The files become the next batch: at an equal version they beat every
        earlier entry of the same cell, cells absent from them survive, and
        nothing is deleted.  With ``replace_loads`` the earlier *loads* at
        this version are taken out in the same step, so a rerun of a date
        leaves one clean load; the base batch and other versions stay.  On
        failure the table is left as it was.  Returns the batch number.
        """
        with self._writer():
            live = self.live()
            batch = max(live, default=0) + 1
            earlier = self.load_batches(version) if replace_loads else []
            files = f"{self._new_files()}/batch={batch}"
            fs.rename(self.spark, files_dir, posixpath.join(self.path, files))
            self._publish({n: b for n, b in live.items() if n not in earlier} | {batch: Batch(files, int(version))})
        return batch

    def drop_version(self, version: int) -> bool:
        """Remove every entry written at ``version``.

        Loads at that version go with their batch; the base batch, if it holds
        such entries, is rewritten without them, and both take effect in one
        step.  Dropping a version that was never loaded changes nothing.
        """
        with self._writer():
            return self._drop_version(version)

    def _drop_version(self, version: int) -> bool:
        live, loads = self.live(), self.load_batches(version)
        base = self.entries().where(F.col("batch") == 0)
        base_hit = 0 in live and not base.where(F.col("version") == F.lit(version)).isEmpty()
        if not loads and not base_hit:
            return False
        left = {n: b for n, b in live.items() if n not in loads}
        if base_hit:
            del left[0]
            left |= self._write(base.where(F.col("version") != F.lit(version)))
        self._publish(left)
        return True

    def rewrite(self, entries: DataFrame) -> "CellTable":
        """Replace the whole table by ``entries``.

        Entries stay in the batch that they name, and batches remember the
        version they were loaded at, so a later rerun of a date still replaces
        its earlier loads.
        """
        rewrite_together([(self, entries)])
        return self

    def _rewritten(self, entries: DataFrame) -> dict[int, Batch]:
        live = self.live()
        return {n: Batch(b.files, live[n].version if n in live else None) for n, b in self._write(entries).items()}


def rewrite_together(changes: list[tuple[CellTable, DataFrame]]) -> None:
    """Replace each table by its new entries, all tables in one step.

    Every table first gets a list that holds its batches before and after the
    change and names one common file; when that file appears, the change holds
    for all of them.  If a step before that fails, all tables stay as they were.
    """
    with ExitStack() as writers:
        for table, _ in changes:
            writers.enter_context(table._writer())
        after = [(table, table._rewritten(entries)) for table, entries in changes]
        if len(after) > 1:
            mark = posixpath.join(after[0][0].path, f"_change-{uuid.uuid4().hex[:12]}")
            for table, batches in after:
                table._publish(batches, mark)
            fs.create_new(after[0][0].spark, mark)
        # From here on no table depends on the common file.
        for table, batches in after:
            table._publish(batches)


def bulk_load(spark: SparkSession, files_dir: str, table_path: str, version: int,
              replace_loads: bool = False) -> DataFrame:
    """Upsert a cell-file directory into the table at ``table_path`` as
    ``version`` and return the table's current cells."""
    table = CellTable(spark, table_path)
    table.bulk_load(files_dir, version, replace_loads=replace_loads)
    return table.current()
