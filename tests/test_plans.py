"""Physical plans: pushed filters, pruned scans, partial limits, no Python in the hot path."""

import pytest

from cellforge.jobs import loads, regions, source_reports, store_reports
from cellforge.jobs.common import RISK_TABLE, Tables
from cellforge.plans import load as plan
from cellforge.spec import resolve


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_reaches_the_scan_and_prunes_columns(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(loads.window_filter(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters" in text and "trn_time" in text.split("PushedFilters")[1][:300]
    read = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert read.count(":") == 11


def test_keep_last_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(loads.dedup_last(spark, small_dir))
    assert "WindowGroupLimit" in text
    assert text.index("Exchange") < text.rindex("WindowGroupLimit")


def test_records_are_partitioned_before_expanding_into_cells(spark, small_dir):
    t = Tables(spark, small_dir)
    spec = t.specs()[RISK_TABLE]
    load = resolve(spec, "20191101")
    records = plan.extract(spark, load, {"risk_results": t.risk_results}, latest_only=True)
    sized = plan_text(plan.build_cells(records, spec, t.regions(RISK_TABLE)))
    assert "Exchange" in sized[sized.index("Generate"):]
    text = plan_text(plan.build_cells(records, spec, t.regions(RISK_TABLE), partitions=4))
    generate = text.index("Generate")
    assert "rangepartitioning" in text[generate:]


@pytest.mark.parametrize("job", [
    loads.run_load_daily_window, loads.export_delimited, loads.to_cells, store_reports.current_cells,
    store_reports.reconcile_store_with_source, source_reports.null_token_audit,
    source_reports.unencodable_values, regions.sort_by_row_key, regions.assign_regions,
])
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_hot_rows_limited_before_shuffle(spark, small_dir):
    text = plan_text(store_reports.hot_row_keys(spark, small_dir))
    assert text.count("WindowGroupLimit") >= 2
