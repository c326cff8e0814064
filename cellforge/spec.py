"""Per-table load settings and their resolution for one data date.

A ``LoadSpec`` holds what a table's load needs: the column family, the
qualifier list (row key first), the literal delimiter of its dumps, path
templates with ``{table_names}`` and ``{date}``, the window length (``months``
or ``days``), the source database kind and the extract statement with
``date_begin`` / ``date_end`` placeholders.

Settings live in a small table (one row per target table) and are read once
on the driver: they are job parameters, not data.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from .functions.dates import date_key, parse_data_date, window_bounds


@dataclasses.dataclass(frozen=True)
class LoadSpec:
    table: str
    family: str
    columns: tuple[str, ...]
    delimiter: str = ","
    input_path: str = "/hinput/{table_names}/{date}/{table_names}.txt"
    output_path: str = "/hdata/{table_names}/{date}"
    months: int | None = None
    days: int | None = None
    db_type: str = "mysql"
    statement: str = ""
    null_token: str = "NULL"
    header: bool = False
    # Keep-last order among the statement's rows of one key: greatest first,
    # then the greatest whole row in table order.  Names that neither the
    # result nor its source has are skipped.
    order_by: tuple[str, ...] = ("time_stamp", "seq_no")

    @property
    def key_column(self) -> str:
        return self.columns[0]

    @property
    def qualifiers(self) -> tuple[str, ...]:
        """The qualifiers that become cells (all columns but the key)."""
        return self.columns[1:]

    @property
    def window_column(self) -> str | None:
        """The column that the statement compares with the window's begin."""
        found = _WINDOW_COLUMN.search(self.statement)
        return found.group(1) if found else None

    @staticmethod
    def from_row(row) -> "LoadSpec":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)

        def _int(v):
            return None if v is None else int(v)

        return LoadSpec(
            table=d["table_name"], family=d["family"],
            columns=tuple(d["qualifiers"]), delimiter=d["delimiter"],
            input_path=d["input_file"], output_path=d["output_file"],
            months=_int(d.get("month")), days=_int(d.get("day")),
            db_type=d.get("db_type") or "mysql", statement=d.get("statement") or "")


def read_specs(specs: DataFrame) -> dict[str, LoadSpec]:
    """All load settings of a settings table, keyed by table name."""
    return {r["table_name"]: LoadSpec.from_row(r) for r in specs.collect()}


# Placeholders of the extract statement, filled with the window bounds.
_WINDOW_COLUMN = re.compile(r"(\w+)\s*>=?\s*'?date_begin\b", re.IGNORECASE)
_PLACEHOLDER = re.compile(r"'(date_begin|date_end)'|\b(date_begin|date_end)\b")


def clean_statement(statement: str) -> str:
    """The statement without surrounding blanks and one trailing semicolon."""
    text = statement.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def fill_statement(statement: str, begin: dt.date, end: dt.date, literal: str = "date") -> str:
    """Replace the placeholders by quoted ISO dates (never quoting twice).

    ``literal="timestamp"`` writes midnight explicitly (``'yyyy-MM-dd
    00:00:00'``) for databases that do not read a bare date as a timestamp.
    """
    suffix = " 00:00:00" if literal == "timestamp" else ""
    values = {"date_begin": begin.isoformat() + suffix, "date_end": end.isoformat() + suffix}

    def _sub(m: re.Match) -> str:
        return "'" + values[m.group(1) or m.group(2)] + "'"

    return _PLACEHOLDER.sub(_sub, clean_statement(statement))


def has_placeholders(statement: str) -> bool:
    return "date_begin" in statement and "date_end" in statement


def fill_path(template: str, table: str, data_date: str | dt.date) -> str:
    """A path template with the table name and the data date filled in."""
    day = data_date if isinstance(data_date, str) else date_key(data_date)
    return template.replace("{table_names}", table).replace("{date}", day)


def under_root(path: str, fs_root: str | None) -> str:
    """Place the path part of ``path`` under another file-system root.

    ``hdfs://host:9000/hinput/t/20191101/t.txt`` with root ``/data`` becomes
    ``/data/hinput/t/20191101/t.txt``; without a root the path is kept.
    """
    if not fs_root:
        return path
    return fs_root.rstrip("/") + urlparse(path).path


@dataclasses.dataclass(frozen=True)
class ResolvedLoad:
    spec: LoadSpec
    data_date: str
    window_begin: dt.date
    window_end: dt.date
    sql: str
    input_path: str
    output_path: str

    @property
    def staging_dir(self) -> str:
        """The dated staging directory (the input file's folder)."""
        return self.input_path.rsplit("/", 1)[0]

    @property
    def version(self) -> int:
        return int(self.data_date)


def resolve(spec: LoadSpec, data_date: str | dt.date, literal: str = "date") -> ResolvedLoad:
    """Window bounds, runnable SQL and concrete paths of one load.

    Settings with both ``months`` and ``days`` are rejected.
    """
    day = data_date if isinstance(data_date, dt.date) else parse_data_date(data_date)
    if spec.months is not None and spec.days is not None:
        raise ValueError(f"{spec.table}: month and day are both set")
    begin, end = window_bounds(day, spec.months, spec.days)
    key = date_key(day)
    return ResolvedLoad(
        spec=spec, data_date=key, window_begin=begin, window_end=end,
        sql=fill_statement(spec.statement, begin, end, literal),
        input_path=fill_path(spec.input_path, spec.table, key),
        output_path=fill_path(spec.output_path, spec.table, key))


def spec_problems(spec: LoadSpec, region_count: int) -> list[str]:
    """Every problem that stops a table's settings from loading."""
    problems = []
    if spec.months is not None and spec.days is not None:
        problems.append("month_and_day")
    for value in (spec.months, spec.days):
        if value is not None and value <= 0:
            problems.append("bad_interval")
            break
    if len(spec.delimiter or "") != 1:
        problems.append("delimiter_length")
    lowered = [c.lower() for c in spec.columns]
    if len(set(lowered)) != len(lowered):
        problems.append("duplicate_qualifier")
    if region_count == 0:
        problems.append("no_regions")
    if (spec.months is not None or spec.days is not None) and not has_placeholders(spec.statement):
        problems.append("no_placeholders")
    return problems
