"""Streaming loads give the batch result whatever the batching, across a stop and restart."""

import os

from pyspark.sql import functions as F

from cellforge.operators.records import dedup_last
from cellforge.streaming import dedup_upsert, late_rows

SCHEMA = "req_id string, seq_no string, time_stamp long, status string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_dedup_upsert_survives_restart(spark, scratch):
    src, target, ckpt = (os.path.join(scratch, n) for n in ("src", "target", "ckpt"))
    # Made-up writes: one request updated in later files, one exact copy, one tie on write time.
    parts = [
        [("r1", "1", 10, "A"), ("r2", "1", 10, "A")],
        [("r1", "2", 20, "B"), ("r2", "1", 10, "A")],
        [("r3", "1", 5, "A"), ("r2", "2", 10, "C")],
        [("r1", "1", 15, "Z")],
    ]
    schema = _rows(spark, parts[0]).schema

    def write(i):
        _rows(spark, parts[i]).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))

    def run():
        q = dedup_upsert.start_dedup_upsert(spark, os.path.join(src, "*"), schema, "req_id",
                                            ["time_stamp", "seq_no"], target, ckpt,
                                            max_files_per_trigger=1)
        q.awaitTermination()

    write(0)
    write(1)
    run()
    write(2)
    write(3)
    run()
    got = dedup_upsert.current_rows(spark, target, schema, "req_id", ["time_stamp", "seq_no"])
    everything = _rows(spark, [r for p in parts for r in p])
    expected = dedup_last(everything, "req_id", ["time_stamp", "seq_no"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_late_rows_by_window_and_write_time(spark, scratch):
    import datetime as dt

    rows = [("a", dt.datetime(2019, 10, 5), 1572566400000 - 1),   # written before 2019-11-01
            ("b", dt.datetime(2019, 10, 5), 1572566400000),       # written at the close
            ("c", dt.datetime(2019, 10, 1), 1572566400000 + 5)]   # on a bound: no window
    df = spark.createDataFrame(rows, "req_id string, trn_time timestamp_ntz, time_stamp long")
    got = {r.req_id: (r.data_date, r.late) for r in late_rows.classify_rows(df).collect()}
    assert got == {"a": ("20191101", False), "b": ("20191101", True), "c": (None, None)}
