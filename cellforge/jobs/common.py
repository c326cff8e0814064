"""Shared pieces of the jobs: table access and the standard parameters.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per table (``<data_dir>/<table>.parquet``), and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.regions import Region, table_regions
from ..session import apply_settings, new_work_dir
from ..sources.store_table import CellTable
from ..spec import LoadSpec, read_specs

# The data date and target tables the jobs are run for.
DATA_DATE = "20191101"
RISK_TABLE = "txn_risk"
CUSTOMER_TABLE = "cst_info"
# Monthly data dates covered by the source data.
FIRST_MONTH, LAST_MONTH = "20190701", "20200201"


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # One DataFrame per table: the file listing and schema are read once.
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(
                os.path.join(self.data_dir, f"{name}.parquet"))
        return self._frames[name]

    def specs(self) -> dict[str, LoadSpec]:
        return read_specs(self.load_specs)

    def regions(self, table: str) -> list[Region]:
        return table_regions(self.region_bounds, table)

    def stored_entries(self, table: str) -> DataFrame:
        """The store's entries of one table (row_key, family, qualifier, version, value)."""
        return (self.stored_cells.where(F.col("table_name") == table)
                .select("row_key", "family", "qualifier", "version", "cell_value"))


def fresh_table(spark: SparkSession, work: str, t: Tables, table: str,
                regions: list[Region] | None, start_from_store: bool = True) -> CellTable:
    """A target table in ``work`` holding the store's current entries of ``table``."""
    cell_table = CellTable(spark, os.path.join(work, "store", table))
    if start_from_store:
        cell_table.create(t.stored_entries(table), regions)
    return cell_table


def work_dir(spark: SparkSession, purpose: str) -> str:
    return new_work_dir(spark, purpose)
