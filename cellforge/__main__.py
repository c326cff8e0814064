"""Run one job from the command line.

    python -m cellforge <job> <data_dir> [<output_dir>] [--master local[8]]
    python -m cellforge load <table> <yyyyMMdd> <data_dir> --store <root> [--root <fs root>]
    python -m cellforge run <mysql|db2|file> <table> <yyyyMMdd> --settings <folder> --store <root>
                            [--connections <file>] [--reads <n>] [--root <fs root>] [--quarantine <folder>]

``load`` takes its rows from the tables of a folder.  ``run`` takes them from
the table's database, or else from its staged dumps, and ends with exit code 99
after an error.
``<job>`` is a job name such as ``run_load`` or ``current_cells`` (see
``python -m cellforge --list``).  The result is written as Parquet to
``<output_dir>``, or its first rows are shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import json

from .jobs import (history, log_reports, loads, raw_dumps, regions, settings, source_reports, staging_reports,
                   store_changes, store_reports, streams)
from .session import build_session

_MODULES = (loads, store_reports, store_changes, history, raw_dumps, source_reports, staging_reports, log_reports, settings,
            regions, streams)


def jobs() -> dict:
    """Every job of the package, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def load_command(argv: list[str]) -> int:
    """``load <table> <yyyyMMdd> <data_dir> --store <root> [--root <fs root>]``."""
    from .jobs.loads import load_table

    parser = argparse.ArgumentParser(prog="python -m cellforge load")
    parser.add_argument("table")
    parser.add_argument("data_date")
    parser.add_argument("data_dir")
    parser.add_argument("--store", required=True, help="folder holding the target tables")
    parser.add_argument("--root", default=None, help="file-system root for staging and cell files")
    parser.add_argument("--validate", action="store_true", help="check cell files before loading")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    cells = load_table(spark, args.data_dir, args.table, args.data_date, store_root=args.store,
                       fs_root=args.root, validate=args.validate)
    print(f"{args.table} {args.data_date}: {cells.count()} current cells")
    return 0


def run_command_line(argv: list[str]) -> int:
    """``run``: a load from a database or from staged dumps.

    ``--settings`` is a folder with the tables load_specs and region_bounds.
    ``--connections`` is a JSON file with the JDBC options of each table that
    has a database.
    """
    from .jobs.common import Tables
    from .plans.command import Installation, run_command

    parser = argparse.ArgumentParser(prog="python -m cellforge run")
    parser.add_argument("arguments", nargs="*", metavar="type table date")
    parser.add_argument("--settings", required=True, help="folder with load_specs and region_bounds")
    parser.add_argument("--store", required=True, help="folder holding the target tables")
    parser.add_argument("--connections", default=None, help="JSON file: table name to JDBC options")
    parser.add_argument("--reads", type=int, default=4, help="connections to a database at most")
    parser.add_argument("--root", default=None, help="file-system root for staging and cell files")
    parser.add_argument("--quarantine", default=None, help="folder for staged lines that cannot be loaded")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    connections = {}
    if args.connections:
        with open(args.connections, encoding="utf-8") as file:
            connections = json.load(file)
    spark = build_session(master=args.master)
    tables = Tables(spark, args.settings)
    specs = tables.specs()
    place = Installation(specs, {name: tables.regions(name) for name in specs}, args.store, connections,
                         args.root, args.quarantine, args.reads)
    done = run_command(spark, args.arguments, place)
    if done.loaded is not None:
        print(f"{' '.join(args.arguments)}: {done.loaded.count()} cells from the {done.source} source")
    return done.exit_code


def main(argv: list[str] | None = None) -> int:
    import sys

    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "load":
        return load_command(argv[1:])
    if argv and argv[0] == "run":
        return run_command_line(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m cellforge")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()[0]
            print(f"{name:32} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
