"""Hand-derived cases for the loader's rules, on rows built in the test."""

import time
import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellforge.functions.dates import minus_months, window_bounds
from cellforge.operators import records as rec
from cellforge.operators.regions import Region, assign_regions, order_regions, rank_keys
from cellforge.plans import load as plan
from cellforge.sources import cellfiles, staging
from cellforge.sources.store_table import CellTable
from cellforge.spec import LoadSpec, fill_path, fill_statement, resolve

# Made-up dump lines for the tests below.
FIRST_LOAD = ["2,bob,20", "10,eve,", "1,ann,5", "2,bob,25", "3,cat,NULL,extra"]
SPEC = LoadSpec(table="people", family="cf", columns=("ID", "NAME", "AMT"),
                input_path="/hinput/{table_names}/{date}/{table_names}.txt",
                output_path="/hdata/{table_names}/{date}")
REGIONS = order_regions([Region(0, "", "2"), Region(1, "2", "3"), Region(2, "3", "")])


def _stage(scratch, lines, day="20191101", name="people", spec=SPEC):
    path = os.path.join(scratch, "hinput", name, day)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def _cells(table):
    return sorted((r.row_key, r.qualifier, r.cell_value, r.version) for r in table.current().collect())


def test_first_and_second_load(spark, scratch):
    _stage(scratch, FIRST_LOAD)
    table = CellTable(spark, os.path.join(scratch, "store", "people"))
    plan.run_load_from_staged(spark, SPEC, "20191101", table, REGIONS, fs_root=scratch)
    assert _cells(table) == [
        ("1", "AMT", "5", 20191101), ("1", "NAME", "ann", 20191101),
        ("10", "AMT", "", 20191101), ("10", "NAME", "eve", 20191101),
        ("2", "AMT", "25", 20191101), ("2", "NAME", "bob", 20191101),
        ("3", "AMT", "NULL", 20191101), ("3", "NAME", "cat", 20191101)]
    second = LoadSpec(table="people", family="cf", columns=("ID", "AMT"),
                      input_path=SPEC.input_path, output_path=SPEC.output_path)
    _stage(scratch, ["2,30", "4,7"], day="20191102")
    plan.run_load_from_staged(spark, second, "20191102", table, REGIONS, fs_root=scratch)
    cells = {(k, q): v for k, q, v, _ in _cells(table)}
    assert len(cells) == 9
    assert cells[("2", "AMT")] == "30" and cells[("2", "NAME")] == "bob" and cells[("4", "AMT")] == "7"


def test_cell_files_sorted_and_in_regions(spark, scratch):
    _stage(scratch, FIRST_LOAD)
    records = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191101"),
                                  root=scratch)
    path = os.path.join(scratch, "cells")
    cellfiles.write_cell_files(plan.build_cells(records, SPEC, REGIONS), path, version=1,
                               repartition=False)
    report = {r.region_id: r for r in cellfiles.validate_cell_files(spark, path, REGIONS).collect()}
    assert {k: (r.cells, r.min_key, r.max_key) for k, r in report.items()} == {
        0: (4, "1", "10"), 1: (2, "2", "2"), 2: (2, "3", "3")}
    assert all(r.misordered == 0 and r.misplaced == 0 for r in report.values())
    for region in os.listdir(path):
        if not region.startswith("region_id="):
            continue
        for name in os.listdir(os.path.join(path, region)):
            if name.endswith(".parquet"):
                rows = spark.read.parquet(os.path.join(path, region, name)).collect()
                keys = [(r.row_key, r.family, r.qualifier) for r in rows]
                assert keys == sorted(keys)


def test_validation_counts_bad_files(spark, scratch):
    path = os.path.join(scratch, "bad")
    rows = [("2", "cf", "B", "x", 1), ("1", "cf", "A", "y", 1), ("9", "cf", "A", "z", 1)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                     "cell_value string, version long")
    df.coalesce(1).write.parquet(os.path.join(path, "region_id=0"))
    report = cellfiles.validate_cell_files(spark, path, REGIONS).collect()[0]
    assert report.cells == 3 and report.misordered == 1 and report.misplaced == 2


def test_misordered_cells_are_found_at_every_place(spark, scratch):
    rng = random.Random(6)
    cells = [(f"k{rng.randint(0, 9)}{k // 9:02}", rng.choice("fg"), rng.choice("AB"), "v", None, rng.randint(0, 1)) for k in range(200)]
    path = os.path.join(scratch, "files")
    spark.createDataFrame(cells, cellfiles.CELL_FILE_SCHEMA).coalesce(1).write.partitionBy("region_id").parquet(path)
    before = {0: None, 1: None}
    wrong = Counter()
    for cell in sorted(cells, key=lambda c: c[5]):
        wrong[cell[5]] += before[cell[5]] is not None and cell[:3] <= before[cell[5]]
        before[cell[5]] = cell[:3]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("1", "7", old):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            assert {r.region_id: r.misordered for r in cellfiles.validate_cell_files(spark, path, REGIONS).collect()} == wrong
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


@pytest.mark.parametrize("delimiter", ["|", "."])
def test_literal_delimiters(spark, scratch, delimiter):
    spec = LoadSpec(table="people", family="cf", columns=("ID", "NAME", "AMT"), delimiter=delimiter,
                    input_path=SPEC.input_path, output_path=SPEC.output_path)
    _stage(scratch, [line.replace(",", delimiter) for line in FIRST_LOAD])
    table = CellTable(spark, os.path.join(scratch, "store", "people"))
    plan.run_load_from_staged(spark, spec, "20191101", table, REGIONS, fs_root=scratch)
    assert len(_cells(table)) == 8


def test_sort_uses_real_key_and_text_order(spark):
    keys = ["2", "10", "1", "a", "B", "é", "～", "\U0001F600"]
    ranked = rank_keys(spark.createDataFrame([(k,) for k in keys], "row_key string"), partitions=3)
    got = [r.row_key for r in ranked.orderBy("position").collect()]
    assert got == ["1", "10", "2", "B", "a", "é", "～", "\U0001F600"]
    assert [r.position for r in ranked.orderBy("position").collect()] == list(range(8))


def test_short_winner_fails_even_under_count(spark, scratch):
    _stage(scratch, ["1,x", "1,ann,5"])
    rec_ok = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191101"),
                                 root=scratch)
    assert rec_ok.count() == 1
    _stage(scratch, ["1,ann,5", "1,x"], day="20191102")
    records = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191102"),
                                  root=scratch)
    with pytest.raises(Exception, match="fewer than 3 fields, key 1"):
        records.count()


def test_blank_lines_skipped_and_empty_key_fails(spark, scratch):
    _stage(scratch, ["", "1,ann,5"])
    records = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191101"),
                                  root=scratch)
    assert records.count() == 1
    _stage(scratch, [",a,b"], day="20191102")
    bad = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191102"),
                              root=scratch)
    with pytest.raises(Exception, match="empty key"):
        bad.count()


def test_strict_export_rejects_delimiter_and_line_break(spark):
    ok = spark.createDataFrame([("a", "b")], "x string, y string")
    assert rec.export_delimited(ok, ",", strict=True).collect()[0].line == "a,b"
    for value in ("a,b", "two\nlines"):
        df = spark.createDataFrame([("k", value)], "x string, y string")
        with pytest.raises(Exception, match="delimiter or a line break"):
            rec.export_delimited(df, ",", strict=True).collect()


def test_header_dropped_when_given(spark, scratch):
    _stage(scratch, ["ID,NAME,AMT", "1,ann,5"])
    records = plan.staged_records(spark, SPEC, os.path.join(scratch, "hinput", "people", "20191101"),
                                  root=scratch)
    assert [r._c0 for r in records.collect()] == ["1"]


def test_null_through_text_and_directly(spark):
    df = spark.createDataFrame([("1", None, "")], "id string, a string, b string")
    direct = rec.to_cells(df, "cf")
    assert sorted((r.qualifier, r.cell_value) for r in direct.collect()) == [("b", "")]
    line = rec.export_delimited(df, ",").collect()[0].line
    assert line == "1,NULL,"


def test_window_bounds_and_closed(spark):
    rows = [(dt.datetime(2019, 10, 1),), (dt.datetime(2019, 10, 15),), (dt.datetime(2019, 11, 1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert rec.window_filter(df, "t", "20191101").count() == 1
    assert rec.window_filter(df, "t", "20191101", closed="left").count() == 2
    with pytest.raises(ValueError):
        window_bounds("20191101", months=1, days=1)
    assert window_bounds("20191101") == (dt.date(2019, 10, 1), dt.date(2019, 11, 1))
    assert minus_months(dt.date(2019, 11, 1), 2) == dt.date(2019, 9, 1)
    assert minus_months(dt.date(2019, 3, 31), 1) == dt.date(2019, 2, 28)


def test_placeholders_and_paths():
    begin, end = dt.date(2019, 10, 1), dt.date(2019, 11, 1)
    bare = fill_statement("select * from t where x > date_begin and x < date_end;", begin, end)
    quoted = fill_statement("select * from t where x > 'date_begin' and x < 'date_end'", begin, end)
    assert bare == quoted == "select * from t where x > '2019-10-01' and x < '2019-11-01'"
    assert fill_path("/hinput/{table_names}/{date}", "t", "20191101") == "/hinput/t/20191101"
    with pytest.raises(ValueError):
        resolve(LoadSpec(table="t", family="f", columns=("A", "B"), months=1, days=2), "20191101")


def test_older_version_loaded_later_does_not_win(spark, scratch):
    table = CellTable(spark, os.path.join(scratch, "t"))
    cells = spark.createDataFrame([("k", "f", "q", "new", 0)], "row_key string, family string, "
                                  "qualifier string, cell_value string, region_id int")
    for version, value in ((2, "new"), (1, "old")):
        path = os.path.join(scratch, f"files{version}")
        cellfiles.write_cell_files(cells.withColumn("cell_value", F.lit(value)), path, version=version)
        table.bulk_load(path, version)
    assert [(r.cell_value, r.version) for r in table.current().collect()] == [("new", 2)]


def test_failed_load_leaves_table_and_staging(spark, scratch):
    _stage(scratch, ["1,ann,5"])
    table = CellTable(spark, os.path.join(scratch, "store", "people"))
    plan.run_load_from_staged(spark, SPEC, "20191101", table, REGIONS, fs_root=scratch)
    before = _cells(table)
    _stage(scratch, [",x,y"], day="20191102")
    with pytest.raises(Exception):
        plan.run_load_from_staged(spark, SPEC, "20191102", table, REGIONS, fs_root=scratch)
    assert _cells(table) == before
    staged = os.path.join(scratch, "hinput", "people", "20191102", "part-0.txt")
    assert open(staged, encoding="utf-8").read() == ",x,y\n"


def test_empty_restage_empties_only_that_date(spark, scratch):
    root = os.path.join(scratch, "stage")
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    staging.stage_snapshot(lines, os.path.join(root, "t", "20191101"))
    staging.stage_snapshot(lines, os.path.join(root, "t", "20191201"))
    staging.stage_snapshot(lines.where("false"), os.path.join(root, "t", "20191101"))
    back = staging.read_staged_dates(spark, {d: os.path.join(root, "t", d) for d in ("20191101", "20191201")})
    assert sorted((r.data_date, r.line) for r in back.collect()) == [("20191201", "a"), ("20191201", "b")]


def test_rerun_replaces_earlier_loads_of_the_date(spark, scratch):
    table = CellTable(spark, os.path.join(scratch, "t"))
    base = spark.createDataFrame([("k", "f", "old", "x", 5)], "row_key string, family string, "
                                 "qualifier string, cell_value string, version long")
    table.create(base.select("row_key", "family", "qualifier", "version", "cell_value"))
    schema = "row_key string, family string, qualifier string, cell_value string, region_id int"
    first = spark.createDataFrame([("k", "f", "a", "1", 0), ("k", "f", "b", "1", 0)], schema)
    rerun = spark.createDataFrame([("k", "f", "a", "2", 0)], schema)
    for i, cells in enumerate((first, rerun)):
        path = os.path.join(scratch, f"files{i}")
        cellfiles.write_cell_files(cells, path, version=7)
        table.bulk_load(path, 7, replace_loads=True)
    assert sorted((r.qualifier, r.cell_value) for r in table.current().collect()) == [("a", "2"), ("old", "x")]
    assert table.drop_version(7) and [r.qualifier for r in table.current().collect()] == ["old"]
    assert not table.drop_version(8)


def test_staged_line_numbers_across_small_splits(spark, scratch):
    # Many short lines in one file, read with a tiny split size, still number 1..n in order.
    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    lines = [f"k{i:05d},{'x' * (i % 7)}" for i in range(3000)]
    with open(os.path.join(path, "a.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = staging.read_numbered_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, s) for i, s in enumerate(lines)]


def test_assign_regions_one_partition_each(spark):
    keys = spark.createDataFrame([(k,) for k in ["0", "1", "19", "2", "25", "3", "z"]], "row_key string")
    placed = assign_regions(keys, REGIONS, one_partition_per_region=True)
    parts = placed.rdd.glom().map(lambda p: sorted({r.region_id for r in p})).collect()
    assert sorted(p for p in parts if p) == [[0], [1], [2]]


def test_operator_entry_points(spark, scratch):
    from cellforge.operators.regions import sort_by_row_key
    from cellforge.sources.store_table import bulk_load

    lines = spark.createDataFrame([("a,b",), (",x",), ("nodelim",), ("k\tv,1",)], "line string")
    keys = [r.row_key for r in rec.extract_row_key(lines, ",").collect()]
    assert keys == ["a", "", "nodelim", "k\tv"]
    df = spark.createDataFrame([(k,) for k in ["b", "10", "1", "a", "2"]], "row_key string")
    parts = sort_by_row_key(df, num_partitions=2).rdd.glom().map(lambda p: [r.row_key for r in p]).collect()
    assert [k for p in parts for k in p] == ["1", "10", "2", "a", "b"]
    cells = spark.createDataFrame([("k", "f", "q", "v", 0)], "row_key string, family string, "
                                  "qualifier string, cell_value string, region_id int")
    path = os.path.join(scratch, "files")
    cellfiles.write_cell_files(cells, path, version=3)
    out = bulk_load(spark, path, os.path.join(scratch, "table"), 3)
    assert [(r.row_key, r.version, r.cell_value) for r in out.collect()] == [("k", 3, "v")]


def test_null_key_stops_keep_last(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    with pytest.raises(Exception, match="null key"):
        rec.dedup_last(df, "k", ["v"]).count()
    assert rec.dedup_last(df, "k", ["v"], require_key=False).count() == 2


def test_quarantine_sets_bad_lines_aside_and_loads_the_rest(spark, scratch):
    # Made-up dump: a header, a short line, an empty key, a blank and two versions of key 1.
    _stage(scratch, ["ID,NAME,AMT", "1,ann,5", "2,bob", ",x,y", "", "1,ann,6\r"])
    table = CellTable(spark, os.path.join(scratch, "store", "people"))
    quarantine = os.path.join(scratch, "quarantine")
    result = plan.load_staged_quarantined(spark, SPEC, "20191101", table, REGIONS, quarantine,
                                          fs_root=scratch)
    bad = sorted((r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert bad == [(3, "short"), (4, "empty_key")]
    cells = sorted((r.row_key, r.qualifier, r.cell_value)
                   for r in table.entries().where(F.col("batch") == result.batch).collect())
    assert cells == [("1", "AMT", "6"), ("1", "NAME", "ann")]


def test_thousands_of_regions_get_a_partition_each(spark):
    bounds = ["", *(f"{n:05d}" for n in range(1, 5000)), ""]
    regions = order_regions([Region(n, *bounds[n:n + 2]) for n in range(5000)])
    keys = spark.createDataFrame([("",), ("00000z",), ("00001",), ("02500x",), ("04999",), ("é",), (None,)], "row_key string")
    placed = assign_regions(keys, regions, one_partition_per_region=True)
    assert placed.rdd.getNumPartitions() == 5000
    assert {r.row_key: r.region_id for r in assign_regions(keys, regions).collect()} == {
        "": 0, "00000z": 0, "00001": 1, "02500x": 2500, "04999": 4999, "é": 4999, None: None}


def test_staged_rows_follow_keep_last_order(spark, scratch):
    from cellforge.sources.staging import read_numbered_lines

    # Made-up source rows: key k written three times, the latest in the middle of the input.
    rows = [("k", 1, "a"), ("j", 5, "x"), ("k", 9, "c"), ("k", 4, "b"), ("j", 2, "w")]
    src = spark.createDataFrame(rows, "id string, time_stamp long, v string")
    spec = LoadSpec(table="t", family="cf", columns=("ID", "TIME_STAMP", "V"),
                    statement="select * from src", order_by=("time_stamp",))
    plan.extract_and_stage(spark, spec, "20191101", tables={"src": src}, fs_root=scratch)
    staged = read_numbered_lines(spark, os.path.join(scratch, "hinput", "t", "20191101"), root=scratch)
    ordered = [r.line for r in sorted(staged.collect(), key=lambda r: (r.file_path, r.line_no))]
    last = {}
    for line in ordered:
        last[line.split(",")[0]] = line
    assert last == {"k": "k,9,c", "j": "j,5,x"}


def test_range_scan_reads_only_overlapping_regions(spark, scratch):
    table = CellTable(spark, os.path.join(scratch, "t"))
    rows = [(k, "f", "q", 1, f"v{k}") for k in ["0", "1", "15", "2", "25", "3", "9"]]
    entries = spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                          "version long, cell_value string")
    table.create(entries, REGIONS)
    got = table.scan("15", "3", REGIONS)
    assert sorted(r.row_key for r in got.collect()) == ["15", "2", "25"]
    plan_text = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan_text and "region_id" in plan_text.split("PartitionFilters")[1][:200]
    assert sorted(r.row_key for r in table.scan("", "", REGIONS).collect()) == sorted(r[0] for r in rows)


def test_second_writer_is_refused(spark, scratch):
    table = CellTable(spark, os.path.join(scratch, "t"))
    cells = spark.createDataFrame([("k", "f", "q", "v", 0)], "row_key string, family string, "
                                  "qualifier string, cell_value string, region_id int")
    path = os.path.join(scratch, "files")
    cellfiles.write_cell_files(cells, path, version=1)
    with table._writer():
        with pytest.raises(RuntimeError, match="another writer"):
            table.bulk_load(path, 1)
    table.bulk_load(path, 1)
    assert [r.cell_value for r in table.current().collect()] == ["v"]


def test_validated_load_refuses_misplaced_files(spark, scratch, monkeypatch):
    from cellforge.plans import load as load_plan

    src = spark.createDataFrame([("1", "a"), ("5", "b")], "id string, v string")
    spec = LoadSpec(table="t", family="cf", columns=("ID", "V"), statement="select * from src",
                    order_by=())
    table = CellTable(spark, os.path.join(scratch, "store"))
    load_plan.run_load(spark, spec, "20191101", table, REGIONS, tables={"src": src},
                       fs_root=scratch, validate=True)
    assert sorted(r.row_key for r in table.current().collect()) == ["1", "5"]
    # Region bounds that disagree with the files' placement make the check fail.
    shifted = order_regions([Region(0, "", "5"), Region(1, "5", "6"), Region(2, "6", "")])
    real_check = load_plan.check_cell_files
    monkeypatch.setattr(load_plan, "check_cell_files",
                        lambda s, d, _regions: real_check(s, d, shifted))
    with pytest.raises(ValueError, match="misplaced"):
        load_plan.run_load(spark, spec, "20191102", table, REGIONS, tables={"src": src},
                           fs_root=scratch, validate=True)
    assert sorted(r.version for r in table.current().collect()) == [20191101, 20191101]


def test_merge_and_rollback_on_frames(spark):
    from cellforge.operators.store import merge_load, without_version

    schema = "row_key string, family string, qualifier string, version long, cell_value string"
    existing = spark.createDataFrame([("k", "f", "a", 5, "old"), ("k", "f", "b", 9, "kept"),
                                      ("k", "f", "c", 3, "gone")], schema)
    load = spark.createDataFrame([("k", "f", "a", "new"), ("k", "f", "b", "lower"), ("j", "f", "a", "x")],
                                 "row_key string, family string, qualifier string, cell_value string")
    merged = {(r.row_key, r.qualifier): (r.version, r.cell_value)
              for r in merge_load(existing, load, 5).collect()}
    assert merged == {("k", "a"): (5, "new"), ("k", "b"): (9, "kept"), ("k", "c"): (3, "gone"),
                      ("j", "a"): (5, "x")}
    assert sorted(r.qualifier for r in without_version(existing, 3).collect()) == ["a", "b"]


def test_window_does_not_depend_on_the_drivers_time_zone(spark, monkeypatch):
    rows = spark.sql("""select * from values (timestamp_ntz'2019-10-01 00:00:00'), (timestamp_ntz'2019-10-01 00:00:01'),
                        (timestamp_ntz'2019-10-31 23:59:59'), (timestamp_ntz'2019-11-01 00:00:00') as t(trn_time)""")
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        kept = rec.window_filter(rows, "trn_time", "20191101").selectExpr("cast(trn_time as string)").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(r[0] for r in kept) == ["2019-10-01 00:00:01", "2019-10-31 23:59:59"]


def test_key_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(20000).selectExpr("cast(id as string) as row_key")
        got = {r.row_key: r.position for r in rank_keys(keys, partitions=7).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {key: place for place, key in enumerate(sorted(map(str, range(20000))))}


def test_rows_from_the_driver_get_few_partitions(spark):
    from cellforge.sources.cellfiles import partitions_for

    assert partitions_for(spark.createDataFrame([(1,)], "a int")) <= spark.sparkContext.defaultParallelism
