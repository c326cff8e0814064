"""The command line and the table-and-date load entry point."""

import os

from cellforge.__main__ import jobs, main
from cellforge.jobs.loads import load_table
from cellforge.sources.store_table import CellTable
from cellforge.spec import read_specs


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs()) and {"run_load", "current_cells", "stream_dedup_upsert"} <= listed


def test_load_table_into_a_store_and_again(spark, small_dir, scratch):
    store, root = os.path.join(scratch, "store"), os.path.join(scratch, "fs")
    first = load_table(spark, small_dir, "txn_risk_daily", "20191101", store_root=store, fs_root=root)
    rows = sorted(map(tuple, first.collect()))
    again = load_table(spark, small_dir, "txn_risk_daily", "20191101", store_root=store, fs_root=root)
    assert sorted(map(tuple, again.collect())) == rows
    assert rows and {r[3] for r in rows} == {20191101} and {r[1] for r in rows} == {"d"}
    assert os.path.isdir(os.path.join(root, "hinput", "txn_risk_daily", "20191101"))


def test_scheduled_loads_end_in_an_exit_code(spark, small_dir, scratch, capsys):
    spec = read_specs(spark.read.parquet(os.path.join(small_dir, "load_specs.parquet")))["cst_info"]
    staged = os.path.join(scratch, "hinput", "cst_info", "20191101")
    os.makedirs(staged)
    # Made-up dump lines, one of them too short.
    with open(os.path.join(staged, "cst_info.txt"), "w") as file:
        file.write(spec.delimiter.join(["C1"] + ["x"] * (len(spec.columns) - 1)) + "\nC2\n")
    common = ["--settings", small_dir, "--store", os.path.join(scratch, "store"), "--root", scratch,
              "--quarantine", os.path.join(scratch, "aside")]
    assert main(["run", "db2", "cst_info", "20191101", *common]) == 0
    assert f"{len(spec.columns) - 1} cells from the staged source" in capsys.readouterr().out
    store = CellTable(spark, os.path.join(scratch, "store", "cst_info"))
    before = store.current().collect()
    for wrong, reason in ((["file", "cst_info", "20191301"], "20191301"), (["file", "cst_info"], "three arguments"),
                          (["db2", "no_such_table", "20191101"], "no load settings"), (["db2", "cst_info", "20191102"], "nothing staged")):
        assert main(["run", *wrong, *common]) == 99
        assert reason in capsys.readouterr().err
    assert store.current().collect() == before


def test_unknown_table_is_refused(spark, small_dir, scratch):
    import pytest

    with pytest.raises(ValueError, match="no load settings"):
        load_table(spark, small_dir, "no_such_table", "20191101", store_root=scratch, fs_root=scratch)
