"""Sources and sinks: encoded dumps, JDBC extracts, staged files over many splits."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cellforge.operators.regions import Region, order_regions
from cellforge.plans import load as plan
from cellforge.sources import encoded, fs
from cellforge.sources.store_table import CellTable
from cellforge.spec import LoadSpec

SCHEMA = "id string, name string, opened date, at timestamp_ntz"


def test_gb2312_round_trip_keeps_every_value(spark, scratch):
    rows = [("1", "中文, 带逗号", dt.date(2019, 1, 2), dt.datetime(2019, 1, 2, 3, 4, 5, 600)),
            ("2", 'say "hi"\nnext line', None, None),
            ("3", "", dt.date(2019, 1, 3), dt.datetime(2019, 1, 3)),
            ("4", None, None, None),
            ("5", "  padded ", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch, "dump")
    encoded.export_table_encoded(df, path, "GB2312")
    back = encoded.read_table_encoded(spark, path, df.schema, "GB2312")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part-"))
    assert '"1","中文, 带逗号",2019-01-02,2019-01-02 03:04:05.000600\n'.encode("gb2312") in raw
    assert b'"3","",2019-01-03' in raw and b'"4",,,\n' in raw and b'"5","  padded ",,\n' in raw


def test_unencodable_value_fails_before_writing(spark, scratch):
    df = spark.createDataFrame([("1", "smile \U0001F600", None, None)], SCHEMA)
    path = os.path.join(scratch, "dump")
    with pytest.raises(Exception):
        encoded.export_table_encoded(df, path, "GB2312")
    assert os.listdir(scratch) == []


def database(spark, name, rows, schema):
    """Connection options of an in-memory database, made for one test, that holds ``rows``."""
    options = {"url": f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true",
               "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    spark.createDataFrame(rows, schema).write.format("jdbc").options(**options).option("dbtable", name).mode("overwrite").save()
    return options


def test_a_database_gives_the_same_latest_rows_as_tables(spark, scratch):
    # The latest row of "a" is known only from columns that the statement leaves out.
    rows = [("a", "new", 2, "1"), ("a", "old", 1, "9"), ("b", "x", 5, "1"), ("b", "y", 5, "2")]
    schema = "ID string, V string, TIME_STAMP long, SEQ_NO string"
    options = database(spark, "SRC", rows, schema)
    spec = LoadSpec(table="t", family="f", columns=("ID", "V"), statement="select id, v from src")
    found = []
    for name, source in (("db", {"jdbc_options": options, "jdbc_partitions": 2}), ("tables", {"tables": {"src": spark.createDataFrame(rows, schema)}})):
        table = CellTable(spark, os.path.join(scratch, name))
        plan.run_load(spark, spec, "20191101", table, order_regions([Region(0, "", "")]), fs_root=os.path.join(scratch, "fs"), **source)
        found.append({r.row_key: r.cell_value for r in table.current().collect()})
    assert found == [{"a": "new", "b": "y"}] * 2


def test_last_line_wins_across_files_and_splits(spark, scratch):
    spec = LoadSpec(table="t", family="cf", columns=("ID", "V"))
    dated = os.path.join(scratch, "hinput", "t", "20191101")
    os.makedirs(dated)
    for name, tag in (("a.txt", "a"), ("b.txt", "b")):
        with open(os.path.join(dated, name), "w") as fh:
            fh.write("".join(f"k,{tag}{i}\n" for i in range(2000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        records = plan.staged_records(spark, spec, dated, root=scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r._c0, r._c1) for r in records] == [("k", "b1999")]


def test_loading_the_same_date_again_changes_nothing(spark, scratch):
    spec = LoadSpec(table="t", family="cf", columns=("ID", "V"))
    dated = os.path.join(scratch, "hinput", "t", "20191101")
    os.makedirs(dated)
    with open(os.path.join(dated, "a.txt"), "w") as fh:
        fh.write("1,x\n2,y\n1,z\n")
    regions = order_regions([Region(0, "", "2"), Region(1, "2", "")])
    table = CellTable(spark, os.path.join(scratch, "store"))
    plan.run_load_from_staged(spark, spec, "20191101", table, regions, fs_root=scratch)
    first = sorted(map(tuple, table.current().collect()))
    plan.run_load_from_staged(spark, spec, "20191101", table, regions, fs_root=scratch)
    assert sorted(map(tuple, table.current().collect())) == first
    assert table.entries().count() == 2
