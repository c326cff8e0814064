"""Loads follow their statement, read the source once and take the source there is."""

import os

import pytest

from cellforge.operators.regions import Region, order_regions
from cellforge.plans import load as plan
from cellforge.sources.store_table import CellTable
from cellforge.spec import LoadSpec

REGIONS = order_regions([Region(0, "", "")])
# Made-up source rows: the newest row of "a" has another status and lies outside the judged window.
ROWS = [("a", "OK", 1, "x", "2019-10-05", "2019-10-05"), ("a", "OK", 2, "y", "2019-10-06", "2019-10-06"),
        ("a", "NO", 3, "z", "2019-10-07", "2019-12-01"), ("b", "OK", 1, "w", "2019-09-01", "2019-10-02")]
SCHEMA = "id string, st string, time_stamp long, v string, trn_time string, judged string"


def load(spark, scratch, statement, columns=("ID", "V"), **settings):
    source = spark.createDataFrame(ROWS, SCHEMA)
    spec = LoadSpec(table="t", family="f", columns=columns, statement=statement, **settings)
    table = CellTable(spark, os.path.join(scratch, "store"))
    plan.run_load(spark, spec, "20191101", table, REGIONS, tables={"src": source}, fs_root=scratch)
    return {r.row_key: r.cell_value for r in table.current().collect()}


@pytest.mark.parametrize("statement, cells", [
    ("select id, v from src", {"a": "z", "b": "w"}),
    ("select id, v from src where st = 'OK'", {"a": "y", "b": "w"}),
    ("select id, v from src where judged > date_begin and judged < date_end", {"a": "y", "b": "w"}),
    ("select id as renamed, v from src where trn_time > date_begin and trn_time < date_end", {"a": "z"}),
    ("select id, max(v) as v from src group by id;", {"a": "z", "b": "w"}),
    ("select s.id, o.v from src s join src o on s.id = o.id and o.time_stamp = 1", {"a": "x", "b": "w"}),
])
def test_latest_row_is_chosen_among_the_statements_rows(spark, scratch, statement, cells):
    spark.range(3).createOrReplaceTempView("src")
    assert load(spark, scratch, statement) == cells
    assert spark.table("src").columns == ["id"] and spark.table("src").count() == 3
    spark.catalog.dropTempView("src")


def test_joined_tables_may_share_column_names(spark, scratch):
    source = spark.createDataFrame(ROWS, SCHEMA)
    names = spark.createDataFrame([("a", 9, "Ann"), ("b", 9, "Bob")], "id string, time_stamp long, name string")
    spec = LoadSpec(table="t", family="f", columns=("ID", "V", "NAME"), statement="select s.id, s.v, n.name from src s join names n on s.id = n.id")
    table = CellTable(spark, os.path.join(scratch, "store"))
    plan.run_load(spark, spec, "20191101", table, REGIONS, tables={"src": source, "names": names}, fs_root=scratch)
    assert {(r.row_key, r.cell_value) for r in table.current().collect()} == {("a", "z"), ("a", "Ann"), ("b", "w"), ("b", "Bob")}


def test_a_load_reads_its_source_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    source = spark.createDataFrame(spark.createDataFrame(ROWS, SCHEMA).rdd.mapPartitions(counted), SCHEMA)
    spec = LoadSpec(table="t", family="f", columns=("ID", "V"), statement="select id, v from src")
    table = CellTable(spark, os.path.join(scratch, "store"))
    plan.run_load(spark, spec, "20191101", table, REGIONS, tables={"src": source}, fs_root=scratch)
    assert reads.value == len(ROWS)
    lines = spark.read.text(os.path.join(scratch, "hinput", "t", "20191101"))
    assert sorted(r.value for r in lines.collect()) == ["a,x", "a,y", "a,z", "b,w"]


def test_a_rerun_after_compaction_leaves_no_stale_cell(spark, scratch):
    from cellforge.operators.store import newest_entries

    spec = LoadSpec(table="t", family="f", columns=("ID", "V"), statement="select id, v from src", order_by=())
    table = CellTable(spark, os.path.join(scratch, "store"))
    stored = [("old", "f", "V", 20191101, "kept")]
    table.create(spark.createDataFrame(stored, "row_key string, family string, qualifier string, version long, cell_value string"))
    for rows in ([("a", "1"), ("stale", "1")], [("a", "2")]):
        source = spark.createDataFrame(rows, "id string, v string")
        plan.run_load(spark, spec, "20191101", table, REGIONS, tables={"src": source}, fs_root=scratch)
        table.rewrite(newest_entries(table.entries(), 2, ["row_key", "family", "qualifier"]))
    assert {r.row_key: r.cell_value for r in table.current().collect()} == {"old": "kept", "a": "2"}
