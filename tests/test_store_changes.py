"""Changes to the whole store, reads by wall-clock time and raw dumps."""

import os

import pytest

from cellforge.functions.codepage import with_text
from cellforge.jobs import store_changes
from cellforge.jobs.oracle_text import fill
from cellforge.operators import store as st
from cellforge.sources import fs
from cellforge.sources.store_table import CellTable, rewrite_together

from sqlcheck import assert_matches

ENTRY = "row_key string, family string, qualifier string, version long, cell_value string"


@pytest.mark.parametrize("job, sql", [
    (store_changes.cells_as_of_time, store_changes.CELLS_AS_OF_TIME_SQL),
    (store_changes.restamp_wall_clock_versions, store_changes.RESTAMP_WALL_CLOCK_VERSIONS_SQL),
    (store_changes.mirror_source_table, fill(store_changes.MIRROR_SOURCE_TABLE_SQL))])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)


def _encoding(raw: bytes) -> str:
    for name in ("UTF-8", "GB2312"):
        try:
            raw.decode(name)
            return name
        except UnicodeDecodeError:
            pass
    return "unknown"


def test_encodings_are_those_the_codecs_accept(spark):
    # Made-up byte strings: every two-byte code, and malformed UTF-8 of each kind.
    codes = [bytes([a, b]) for a in range(0x80, 0x100) for b in range(0x20, 0x100, 3)]
    odd = [b"", b"\xef\xbb\xbfa", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe4\xb8", "中é".encode(),
           "中文?".encode("gb2312"), "中文".encode("gb2312") + "中".encode(), "镕".encode("gbk")]
    found = with_text(spark.createDataFrame([(c,) for c in codes + odd], "content binary")).collect()
    assert len(found) == len(codes + odd)
    for row in found:
        raw = bytes(row.content)
        assert row.encoding == _encoding(raw), raw
        assert row.text == (None if row.encoding == "unknown" else raw.decode(row.encoding).removeprefix("﻿"))


def _loaded(files, specs) -> set[tuple]:
    """What loading the files gives, line by line."""
    records, cells = {}, {}
    for path, content in sorted(files):
        _, _, table, date, _ = path.split("/")
        if _encoding(content) == "unknown" or table not in specs:
            continue
        spec = specs[table]
        for line in content.decode(_encoding(content)).removeprefix("\ufeff").split("\n"):
            line = line.removesuffix("\r")
            fields = line.split(spec.delimiter)
            if fields[0] and len(fields) >= len(spec.qualifiers) and \
                    line.lower() != spec.delimiter.join(spec.qualifiers).lower():
                records[table, int(date), fields[0]] = fields
    for (table, date, key), fields in sorted(records.items(), key=lambda r: r[0][1]):
        for qualifier, value in list(zip(specs[table].qualifiers, fields))[1:]:
            cells[table, key, specs[table].family, qualifier] = date, value
    return {(*cell, *entry) for cell, entry in cells.items()}


def test_mirroring_twice_changes_nothing(spark, scratch):
    held = [("a", "f", "x", 5, "1"), ("a", "f", "x", 7, "2"), ("a", "f", "y", 10**12, "old"), ("gone", "f", "x", 5, "1")]
    cells = spark.createDataFrame([("a", "f", "x", "2"), ("a", "f", "y", "new"), ("b", "f", "x", "")],
                                  "row_key string, family string, qualifier string, cell_value string")
    table = CellTable(spark, os.path.join(scratch, "t")).create(spark.createDataFrame(held, ENTRY))
    for _ in range(2):
        before = table.entries()
        table.rewrite(st.mirror_cells(table.entries(), cells, 9))
        assert sorted((r.row_key, r.qualifier, r.version, r.cell_value) for r in table.entries().collect()) == [
            ("a", "x", 5, "1"), ("a", "x", 7, "2"), ("a", "y", 9, "new"), ("b", "x", 9, "")]
        assert before.count() == 4  # a reader that began earlier still finds its files


def test_tables_change_together_or_not_at_all(spark, scratch, monkeypatch):
    schema = "row_key string, family string, qualifier string, version long, cell_value string"
    entry = lambda value: spark.createDataFrame([("k", "f", "Q", 1, value)], schema)
    tables = [CellTable(spark, os.path.join(scratch, name)).create(entry("old")) for name in ("one", "two")]
    values = lambda: [r.cell_value for table in tables for r in table.current().collect()]
    create, seen = fs.create_new, []

    def watched(spark, path):
        if "_change-" not in path:
            return create(spark, path)
        seen.append(values())
        if len(seen) == 1:
            raise OSError("the disk is full")
        done = create(spark, path)
        seen.append(values())
        return done

    monkeypatch.setattr(fs, "create_new", watched)
    with pytest.raises(OSError):
        rewrite_together([(table, entry("lost")) for table in tables])
    assert values() == ["old"] * 2
    rewrite_together([(table, entry("new")) for table in tables])
    assert seen == [["old"] * 2, ["old"] * 2, ["new"] * 2] and values() == ["new"] * 2
