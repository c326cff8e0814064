"""Jobs over the load log: run summaries, dates to rerun, dates that missed rows.

The log has one row per load attempt; rows logged twice (same ``run_id``)
count once, data dates are normalised to ``yyyyMMdd`` and statuses compare
ignoring case (a null status is a stopped run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import normalise_date_text
from .common import RISK_TABLE, Tables


def runs(t: Tables) -> DataFrame:
    """The load log, one row per run, with normalised date and status."""
    return (t.load_runs.dropDuplicates(["run_id"])
            .withColumn("data_date", normalise_date_text(F.col("data_date")))
            .withColumn("status", F.upper("status")))


def _seconds(start, end) -> F.Column:
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 1e6


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: runs, dates, failures, stopped runs, last good date, mean run time."""
    r = runs(Tables(spark, data_dir))
    per_date = r.groupBy("table_name", "data_date").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(F.col("status") == "FAILED").alias("_failed"),
        F.count_if(F.col("status").isNull()).alias("_stopped"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("data_date"))).alias("_good"),
        F.sum(F.when(F.col("finished_at").isNotNull(),
                     _seconds(F.col("started_at"), F.col("finished_at")))).alias("_secs"),
        F.count("finished_at").alias("_finished"))
    return per_date.groupBy("table_name").agg(
        F.sum("_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("dates"),
        F.sum("_failed").cast("long").alias("failed"), F.sum("_stopped").cast("long").alias("stopped"),
        F.max("_good").alias("last_success_date"),
        (F.sum("_secs") / F.sum("_finished")).alias("mean_seconds"))


def pending_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, date) pairs whose latest attempt did not succeed."""
    r = runs(Tables(spark, data_dir))
    latest = r.groupBy("table_name", "data_date").agg(
        F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("attempts"))
    return (latest.where(F.coalesce(F.col("_last.status"), F.lit("")) != "SUCCESS")
                  .select("table_name", "data_date", F.col("_last.run_id").alias("last_run_id"),
                          F.col("_last.status").alias("last_status"), "attempts"))


def late_row_reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk load dates whose last successful load missed rows written afterwards."""
    t = Tables(spark, data_dir)
    good = (runs(t).where((F.col("table_name") == RISK_TABLE) & (F.col("status") == "SUCCESS"))
            .groupBy("data_date").agg(F.max("finished_at").alias("last_success_at"))
            .select("data_date", "last_success_at",
                    F.to_date("data_date", "yyyyMMdd").alias("_end")))
    # A date is joined with the rows of each month that its window touches.
    dates = (good.withColumn("_begin", F.add_months("_end", -1))
             .withColumn("_month", F.explode(F.sequence(F.trunc("_begin", "MM"), F.trunc("_end", "MM"),
                                                        F.expr("interval 1 month")))))
    rows = t.risk_results.select("trn_time", "time_stamp", F.trunc("trn_time", "MM").alias("_month"))
    joined = rows.join(dates, "_month").where(
        (F.col("trn_time") > F.col("_begin").cast("timestamp_ntz"))
        & (F.col("trn_time") < F.col("_end").cast("timestamp_ntz")))
    written = F.timestamp_millis("time_stamp").cast("timestamp_ntz")
    late = joined.where(written > F.col("last_success_at"))
    return (late.groupBy("data_date", "last_success_at")
                .agg(F.count(F.lit(1)).alias("late_rows")))


_RUNS_SQL = """
WITH r AS (
  SELECT run_id, table_name, replace(trim(data_date), '-', '') AS data_date, started_at, finished_at,
         upper(status) AS status
  FROM (SELECT * FROM load_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at) = 1))
"""

LOAD_RUN_SUMMARY_SQL = _RUNS_SQL + """
SELECT table_name, count(*) AS runs, count(DISTINCT data_date) AS dates,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status IS NULL) AS stopped,
       max(data_date) FILTER (WHERE status = 'SUCCESS') AS last_success_date,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at IS NOT NULL) / 1e6 AS mean_seconds
FROM r GROUP BY table_name
"""

PENDING_RELOADS_SQL = _RUNS_SQL + """
SELECT table_name, data_date, last_run_id, last_status, CAST(attempts AS INTEGER) AS attempts FROM (
  SELECT table_name, data_date, run_id AS last_run_id, status AS last_status,
         count(*) OVER (PARTITION BY table_name, data_date) AS attempts,
         row_number() OVER (PARTITION BY table_name, data_date ORDER BY started_at DESC, run_id DESC) AS rn
  FROM r) WHERE rn = 1 AND coalesce(last_status, '') <> 'SUCCESS'
"""

LATE_ROW_RELOAD_PLAN_SQL = _RUNS_SQL + """
, g AS (SELECT data_date, max(finished_at) AS last_success_at FROM r
        WHERE table_name = 'txn_risk' AND status = 'SUCCESS' GROUP BY data_date)
SELECT g.data_date, g.last_success_at, count(*) AS late_rows
FROM g JOIN risk_results x
  ON x.trn_time > CAST(strptime(g.data_date, '%Y%m%d') - INTERVAL 1 MONTH AS TIMESTAMP)
 AND x.trn_time < CAST(strptime(g.data_date, '%Y%m%d') AS TIMESTAMP)
WHERE make_timestamp(x.time_stamp * 1000) > g.last_success_at
GROUP BY g.data_date, g.last_success_at
"""
