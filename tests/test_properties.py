"""Properties checked on generated rows and against brute-force versions."""

import datetime as dt
import string

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cellforge.jobs import regions as region_jobs
from cellforge.jobs.common import Tables
from cellforge.operators import records as rec
from cellforge.operators.regions import (approx_quantile_keys, equal_split_ranks, merge_plan,
                                         rank_keys, smallest_hashes, split_plan)
from cellforge.operators.store import current_cells, version_diff

current_cells_of = current_cells

KEYS = st.text(alphabet=string.ascii_letters + string.digits + " é～\U0001F600", min_size=0, max_size=6)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.tuples(KEYS, KEYS, KEYS), min_size=1, max_size=30))
def test_cells_per_key_and_pivot_back(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string")
    latest = rec.dedup_last(df, "k", [])
    cells = rec.to_cells(latest, "cf")
    assert cells.count() == len({r[0] for r in rows}) * 2
    back = rec.cells_to_records(cells, ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in latest.collect())


@SLOW
@given(st.lists(KEYS, min_size=1, max_size=60), st.integers(min_value=1, max_value=6))
def test_rank_keys_is_sorted_position(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = {r.row_key: r.position for r in rank_keys(df, partitions=parts).collect()}
    expected = {k: i for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode("utf-8")))}
    assert got == expected


def _split_brute(keys, regions, limit):
    """Literal simulation: cut every region over ``limit`` at its median key."""
    ranges = [[s, e] for s, e in regions]

    def inside(k, s, e):
        return (s == "" or k >= s) and (e == "" or k < e)

    while True:
        counts = [[k for k in keys if inside(k, s, e)] for s, e in ranges]
        big = [i for i, c in enumerate(counts) if len(c) > limit]
        if not big:
            return [(s, e, len(c)) for (s, e), c in zip(ranges, counts)]
        new = []
        for i, (s, e) in enumerate(ranges):
            if i in big:
                cut = counts[i][len(counts[i]) // 2]
                new += [[s, cut], [cut, e]]
            else:
                new.append([s, e])
        ranges = new


@given(st.lists(st.text(alphabet="0123456789AB", min_size=1, max_size=4), min_size=1, max_size=80, unique=True),
       st.integers(min_value=1, max_value=12))
def test_split_plan_matches_simulation(keys, limit):
    keys = sorted(keys)
    regions = [("", "4"), ("4", "A"), ("A", "")]
    counts = [sum(1 for k in keys if (s == "" or k >= s) and (e == "" or k < e)) for s, e in regions]
    cuts = split_plan(counts, limit)
    out, lo = [], 0
    for (s, e), c, region_cuts in zip(regions, counts, cuts):
        edges = [s] + [keys[x] for x in region_cuts] + [e]
        bounds = [lo] + region_cuts + [lo + c]
        out += [(edges[j], edges[j + 1], bounds[j + 1] - bounds[j]) for j in range(len(edges) - 1)]
        lo += c
    assert out == _split_brute(keys, regions, limit)


@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=10),
       st.integers(min_value=0, max_value=80))
def test_merge_plan_invariants(counts, minimum):
    runs = merge_plan(counts, minimum)
    assert runs[0][0] == 0 and runs[-1][1] == len(counts) - 1
    assert all(a[1] + 1 == b[0] for a, b in zip(runs, runs[1:]))
    sizes = [sum(counts[a:b + 1]) for a, b in runs]
    assert len(runs) == 1 or min(sizes) >= minimum


def test_split_and_merge_jobs_against_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    keys = sorted({r.req_id for r in t.risk_results.select("req_id").collect()},
                  key=lambda s: s.encode("utf-8"))
    regions = [(r.start_key, r.end_key) for r in t.regions("txn_risk")]
    expected = _split_brute(keys, regions, -(-len(keys) // 10))
    got = [(r.start_key, r.end_key, r.keys) for r in
           region_jobs.split_oversized_regions(spark, small_dir).orderBy("region_id").collect()]
    assert got == expected
    merged = region_jobs.merge_undersized_regions(spark, small_dir).collect()
    assert sum(r.keys for r in merged) == len(keys)


def test_approx_split_keys_within_rank_error(spark, small_dir):
    t = Tables(spark, small_dir)
    keys = sorted({r.req_id for r in t.risk_results.select("req_id").collect()},
                  key=lambda s: s.encode("utf-8"))
    n = len(keys)
    got = approx_quantile_keys(t.risk_results.select(F.col("req_id").alias("row_key")), 8,
                               sample_size=200)
    assert got == sorted(got, key=lambda s: s.encode("utf-8")) and len(set(got)) == len(got)
    for i, k in enumerate(got, start=1):
        assert abs(keys.index(k) - i * n / 8) <= 0.1 * n + 1


def test_the_key_sketch_counts_a_repeated_key_once(spark):
    # One key holds most rows and stands in every partition.
    rows = spark.range(20000).select(F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).otherwise("hot").alias("row_key"))
    hashes = {r.row_key: r.hash for r in rows.distinct().select("row_key", F.xxhash64("row_key", F.lit(17)).alias("hash")).collect()}
    for size in (1, 300, 9000):
        found = [r.row_key for r in smallest_hashes(rows.repartition(5), size).collect()]
        assert found == sorted(hashes, key=hashes.get)[:size]


def test_exact_split_keys(spark, small_dir):
    t = Tables(spark, small_dir)
    keys = sorted({r.req_id for r in t.risk_results.select("req_id").collect()},
                  key=lambda s: s.encode("utf-8"))
    got = [r.split_key for r in region_jobs.compute_split_keys(spark, small_dir).orderBy("split_index").collect()]
    assert got == [keys[r] for r in equal_split_ranks(len(keys), 8)]


@SLOW
@given(st.lists(st.tuples(st.sampled_from("ab"), st.sampled_from("xy"), st.integers(1, 6), KEYS),
                min_size=1, max_size=25))
def test_version_diff_agrees_with_two_snapshots(spark, rows):
    df = spark.createDataFrame([(k, "f", q, v, x) for k, q, v, x in rows],
                               "row_key string, family string, qualifier string, version long, cell_value string")
    df = df.dropDuplicates(["row_key", "family", "qualifier", "version"])

    def snap(v):
        return {(r.row_key, r.qualifier): r.cell_value
                for r in current_cells(df.where(F.col("version") <= v)).collect()}

    old, new = snap(2), snap(4)
    expected = {c for c in set(old) | set(new) if old.get(c) != new.get(c)}
    got = {(r.row_key, r.qualifier) for r in version_diff(df, 2, 4).collect()}
    assert got == expected


def test_unencodable_values_brute_force(spark, small_dir):
    from cellforge.jobs.source_reports import unencodable_values

    t = Tables(spark, small_dir)
    expected = {}
    for name in ("risk_results", "cust_profiles"):
        df = getattr(t, name)
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for row in df.select(*text_cols).collect():
            for c in text_cols:
                v = row[c]
                if v is None:
                    continue
                try:
                    v.encode("gb2312")
                except UnicodeEncodeError:
                    expected[(name, c)] = expected.get((name, c), 0) + 1
    got = {(r.table_name, r.column_name): r.rows for r in unencodable_values(spark, small_dir).collect()}
    assert got == expected


def test_approx_counts_within_error(spark, small_dir):
    from cellforge.jobs.source_reports import approx_distinct_keys_per_date, approx_row_count

    t = Tables(spark, small_dir)
    est = approx_row_count(spark, small_dir).collect()[0]
    exact_src = t.risk_results.select("req_id").distinct().count()
    exact_store = t.stored_cells.select("table_name", "row_key").distinct().count()
    assert abs(est.source_keys - exact_src) <= 0.02 * exact_src
    assert abs(est.store_keys - exact_store) <= 0.02 * exact_store
    exact = {r.day: (r.r, r.c) for r in t.risk_results.groupBy(F.to_date("trn_time").alias("day"))
             .agg(F.countDistinct("req_id").alias("r"), F.countDistinct("cst_no").alias("c")).collect()}
    for r in approx_distinct_keys_per_date(spark, small_dir).collect():
        assert abs(r.requests - exact[r.day][0]) <= 0.05 * exact[r.day][0]
        assert abs(r.customers - exact[r.day][1]) <= 0.05 * max(exact[r.day][1], 1)


def test_file_report_matches_files_on_disk(spark, scratch):
    import os

    from cellforge.sources import cellfiles

    rows = [(f"k{i:03d}", "f", q, "v" * (i % 5), i % 3) for i in range(300) for q in ("A", "B")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                        "cell_value string, region_id int")
    path = os.path.join(scratch, "cells")
    cellfiles.write_cell_files(cells, path, version=1, partitions=5)
    report = {r.region_id: (r.files, r.bytes, r.cells) for r in cellfiles.file_report(spark, path).collect()}
    expected = {}
    for region in os.listdir(path):
        if not region.startswith("region_id="):
            continue
        files = [f for f in os.listdir(os.path.join(path, region)) if f.endswith(".parquet")]
        size = sum(os.path.getsize(os.path.join(path, region, f)) for f in files)
        count = sum(1 for r in rows if r[4] == int(region.split("=")[1]))
        expected[int(region.split("=")[1])] = (len(files), size, count)
    assert report == expected


@SLOW
@given(st.sampled_from(list("|.;*+?^$\\,[](){}")),
       st.lists(st.text(alphabet="ab|.;*+?^$\\,[](){} ", max_size=8), min_size=1, max_size=8))
def test_literal_split_equals_python_split(spark, delimiter, lines):
    from cellforge.functions.text import first_field, split_literal

    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(split_literal(F.col("line"), delimiter).alias("f"),
                    first_field(F.col("line"), delimiter).alias("k")).collect()
    assert [list(r.f) for r in got] == [line.split(delimiter) for line in lines]
    assert [r.k for r in got] == [line.split(delimiter)[0] for line in lines]


def test_compaction_keeps_current_cells(spark, small_dir):
    from cellforge.jobs.store_reports import compact_versions, current_cells

    before = sorted(map(tuple, current_cells(spark, small_dir).collect()))
    compacted = compact_versions(spark, small_dir)
    after = sorted(map(tuple, current_cells_of(compacted).collect()))
    assert before == after
    per_cell = compacted.groupBy("table_name", "row_key", "family", "qualifier").count()
    assert per_cell.agg(F.max("count")).first()[0] <= 2


def test_results_do_not_depend_on_partition_counts(spark, small_dir):
    from cellforge.jobs import loads as load_jobs
    from cellforge.jobs import regions as region_jobs
    from cellforge.jobs import store_reports

    jobs = [load_jobs.dedup_last, store_reports.current_cells, store_reports.version_diff,
            region_jobs.sort_by_row_key, store_reports.reconcile_store_with_source]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, small_dir).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_cells_do_not_depend_on_range_partitions(spark, small_dir):
    from cellforge.jobs.common import Tables
    from cellforge.plans import load as plan
    from cellforge.spec import resolve

    t = Tables(spark, small_dir)
    spec = t.specs()["txn_risk"]
    load = resolve(spec, "20191101")
    records = plan.extract(spark, load, {"risk_results": t.risk_results}, latest_only=True)
    outs = [sorted(map(tuple, plan.build_cells(records, spec, t.regions("txn_risk"), partitions=n).collect()))
            for n in (1, 5, 17)]
    assert outs[0] == outs[1] == outs[2] and outs[0]
