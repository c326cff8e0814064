"""Streaming jobs over the source table read as a stream of writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..streaming import dedup_upsert, late_rows
from .common import Tables, work_dir


def _source(t: Tables) -> tuple[str, object]:
    # A pattern, so that the stream also reads a table stored as one file.
    path = os.path.join(t.data_dir, "risk_results.parquet*")
    return path, t.risk_results.schema


def stream_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every request, kept by a restartable streaming aggregation."""
    t = Tables(spark, data_dir)
    path, schema = _source(t)
    work = work_dir(spark, "stream_dedup_upsert")
    order = ["time_stamp", "seq_no"]
    query = dedup_upsert.start_dedup_upsert(
        spark, path, schema, "req_id", order, os.path.join(work, "target"),
        os.path.join(work, "checkpoint"))
    query.awaitTermination()
    current = dedup_upsert.current_rows(spark, os.path.join(work, "target"), schema, "req_id", order)
    return current.select("req_id", "seq_no", "time_stamp", "trn_time", "status", "is_risk")


def stream_late_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached their monthly window after the window's extract ran."""
    t = Tables(spark, data_dir)
    path, schema = _source(t)
    work = work_dir(spark, "stream_late_row_capture")
    out = os.path.join(work, "out")
    query = late_rows.start_late_row_capture(spark, path, schema, out, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    late = late_rows.read_output(spark, out, "late", schema)
    return late.select("req_id", "seq_no", "trn_time", "time_stamp", "data_date", "late_by_ms")


STREAM_DEDUP_UPSERT_SQL = """
SELECT req_id, seq_no, time_stamp, trn_time, status, is_risk FROM risk_results
QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY {order}) = 1
"""

STREAM_LATE_ROW_CAPTURE_SQL = """
WITH r AS (
  SELECT *, date_trunc('month', trn_time) AS m FROM risk_results)
SELECT req_id, seq_no, trn_time, time_stamp, strftime(m + INTERVAL 1 MONTH, '%Y%m%d') AS data_date,
       time_stamp - epoch_ms(m + INTERVAL 1 MONTH) AS late_by_ms
FROM r WHERE trn_time <> m AND time_stamp >= epoch_ms(m + INTERVAL 1 MONTH)
"""
