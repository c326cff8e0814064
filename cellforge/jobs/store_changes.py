"""Jobs that mend or refresh the versioned store, and read it by wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import store as st
from ..operators.records import dedup_last, to_cells
from ..sources.store_table import rewrite_together
from .common import CUSTOMER_TABLE, Tables, fresh_table, work_dir
from .loads import CUSTOMER_CELLS_SQL
from .store_reports import ENTRY, _all_entries, _store_tables

AS_OF = dt.datetime(2019, 10, 15, 12, tzinfo=dt.timezone.utc)
MIRROR_VERSION = 20191201


def cells_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it stood at noon (UTC) of 2019-10-15, whichever way versions were stamped."""
    entries = Tables(spark, data_dir).stored_cells.select(*ENTRY)
    return st.cells_at_time(entries, int(AS_OF.timestamp() * 1000)).select(*ENTRY)


CELLS_AS_OF_TIME_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN version >= 1000000000000 THEN version
                 WHEN version BETWEEN 10000000 AND 99999999
                 THEN epoch_ms(try_strptime(CAST(version AS VARCHAR), '%Y%m%d')) END AS ms
  FROM stored_cells)
SELECT table_name, row_key, family, qualifier, version, cell_value FROM timed
WHERE ms <= epoch_ms(TIMESTAMP '2019-10-15 12:00:00')
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ms DESC, version DESC) = 1
"""


def restamp_wall_clock_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give entries stamped in wall-clock milliseconds the data date of their day.

    Otherwise they would beat every later load.  The change takes effect for
    all tables at once.  Returns all entries after it.
    """
    tables = _store_tables(spark, Tables(spark, data_dir), work_dir(spark, "restamp_wall_clock_versions"))
    rewrite_together([(table, st.restamp_wall_clock(table.entries(), st.CELL)) for table in tables.values()])
    return _all_entries(tables).select(*ENTRY)


RESTAMP_WALL_CLOCK_VERSIONS_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN version >= 1000000000000
                 THEN CAST(strftime(epoch_ms(version), '%Y%m%d') AS BIGINT) ELSE version END AS day
  FROM stored_cells)
SELECT table_name, row_key, family, qualifier, day AS version, cell_value FROM dated
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, day ORDER BY version DESC) = 1
"""


def mirror_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer table so that it holds exactly what the customer master holds."""
    t = Tables(spark, data_dir)
    table = fresh_table(spark, work_dir(spark, "mirror_source_table"), t, CUSTOMER_TABLE, t.regions(CUSTOMER_TABLE))
    latest = dedup_last(t.cust_profiles, "cst_no", ["updated_at"])
    cells = to_cells(latest, "info", key="cst_no", qualifiers={c: c.upper() for c in latest.columns[1:]})
    table.rewrite(st.mirror_cells(table.entries(), cells, MIRROR_VERSION))
    return table.current().select(*ENTRY[1:])


MIRROR_SOURCE_TABLE_SQL = """
WITH source AS (""" + CUSTOMER_CELLS_SQL + """),
held AS (
  SELECT * FROM stored_cells WHERE table_name = 'cst_info'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1)
SELECT s.row_key, s.family, s.qualifier,
       CASE WHEN h.cell_value = s.cell_value THEN h.version ELSE 20191201 END AS version, s.cell_value
FROM source s LEFT JOIN held h ON h.row_key = s.row_key AND h.family = s.family AND h.qualifier = s.qualifier
"""
