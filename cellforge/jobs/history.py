"""Jobs for readers who need the past: records with their period, and activity before each request."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import store as st
from ..operators.activity import earlier_activity
from ..operators.records import dedup_last, to_cells
from ..operators.regions import assign_regions
from ..sources.cellfiles import write_cell_files
from .common import CUSTOMER_TABLE, LAST_MONTH, RISK_TABLE, Tables, fresh_table, work_dir
from .oracle_text import CUSTOMER_COLUMNS

ACTIVITY_DAYS = 7


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state a customer's record was in, with its period, for joins as of a date."""
    t = Tables(spark, data_dir)
    spec = t.specs()[CUSTOMER_TABLE]
    entries = t.stored_entries(CUSTOMER_TABLE).where(F.col("family") == spec.family)
    return st.record_history(st.restamp_wall_clock(entries), list(spec.qualifiers))


_QUALIFIERS = [name.upper() for name, _ in CUSTOMER_COLUMNS[1:]]

RECORD_HISTORY_SQL = f"""
WITH e AS (
  SELECT row_key, qualifier, cell_value, version,
         CASE WHEN version >= 1000000000000 THEN CAST(strftime(epoch_ms(version), '%Y%m%d') AS BIGINT)
              ELSE version END AS day
  FROM stored_cells
  WHERE table_name = 'cst_info' AND family = 'info' AND qualifier IN ({", ".join(f"'{q}'" for q in _QUALIFIERS)})
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, day ORDER BY version DESC) = 1),
s AS (
  SELECT v.row_key, v.day, {", ".join(f"arg_max(e.cell_value, e.day) FILTER (WHERE e.qualifier = '{q}') AS {q}" for q in _QUALIFIERS)}
  FROM (SELECT DISTINCT row_key, day FROM e) v JOIN e ON e.row_key = v.row_key AND e.day <= v.day
  GROUP BY v.row_key, v.day),
c AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY row_key ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{q} IS DISTINCT FROM lag({q}) OVER w" for q in _QUALIFIERS)})
SELECT row_key, day AS valid_from, lead(day) OVER (PARTITION BY row_key ORDER BY day) AS valid_to, {", ".join(_QUALIFIERS)}
FROM c
"""


def load_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store beside every request how active its customer was in the seven days before.

    The figures become the cells REQUESTS_7D and AMOUNT_7D of the request's
    row, for rules that look requests up by key.  Returns them per request.
    """
    t = Tables(spark, data_dir)
    work = work_dir(spark, "load_customer_activity")
    requests = dedup_last(t.risk_results, "req_id", ["time_stamp", "seq_no"]).select(
        "req_id", "cst_no", "trn_time", "trn_amt")
    path = os.path.join(work, "activity")
    earlier_activity(requests, "req_id", "cst_no", "trn_time", "trn_amt", ACTIVITY_DAYS).select(
        "req_id", "cst_no", "trn_time", F.col("earlier").alias("requests_7d"),
        F.col("earlier_amount").cast("decimal(28,2)").alias("amount_7d")).write.parquet(path)
    activity = spark.read.parquet(path)
    regions, version = t.regions(RISK_TABLE), int(LAST_MONTH)
    cells = to_cells(activity.select("req_id", "requests_7d", "amount_7d"), t.specs()[RISK_TABLE].family,
                     qualifiers={"requests_7d": "REQUESTS_7D", "amount_7d": "AMOUNT_7D"})
    files = os.path.join(work, "hdata", RISK_TABLE, LAST_MONTH)
    write_cell_files(assign_regions(cells, regions), files, version=version)
    fresh_table(spark, work, t, RISK_TABLE, regions).bulk_load(files, version)
    return activity


LOAD_CUSTOMER_ACTIVITY_SQL = """
WITH q AS (
  SELECT req_id, cst_no, trn_time, trn_amt FROM risk_results
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1)
SELECT a.req_id, a.cst_no, a.trn_time, CASE WHEN a.cst_no IS NOT NULL THEN count(b.req_id) END AS requests_7d,
       CASE WHEN a.cst_no IS NOT NULL THEN coalesce(sum(b.trn_amt), 0) END AS amount_7d
FROM q a LEFT JOIN q b ON b.cst_no = a.cst_no AND b.trn_time < a.trn_time AND b.trn_time >= a.trn_time - INTERVAL 7 DAY
GROUP BY a.req_id, a.cst_no, a.trn_time
"""
