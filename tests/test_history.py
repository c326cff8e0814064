"""Records with their period, and activity before each request."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cellforge.jobs import history
from cellforge.jobs.oracle_text import fill
from cellforge.operators.activity import earlier_activity
from cellforge.operators.store import record_history

from sqlcheck import assert_matches

CASES = [(history.record_history, history.RECORD_HISTORY_SQL),
         (history.load_customer_activity, fill(history.LOAD_CUSTOMER_ACTIVITY_SQL))]


@pytest.mark.parametrize("job, sql", CASES)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job, sql", CASES)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_a_record_begins_where_a_value_changes(spark):
    entries = [("r", "A", 20200101, "x"), ("r", "A", 20200102, "x"), ("r", "B.1", 20200103, ""), ("r", "A", 20200105, "y"),
               ("r", "other", 20200106, "z"), ("s", "A", 20200101, "x")]
    found = record_history(spark.createDataFrame(entries, "row_key string, qualifier string, version long, cell_value string"),
                           ["A", "B.1"])
    assert sorted(map(tuple, found.collect())) == [
        ("r", 20200101, 20200103, "x", None), ("r", 20200103, 20200105, "x", ""), ("r", 20200105, None, "y", ""),
        ("s", 20200101, None, "x", None)]


def test_activity_equals_a_comparison_of_all_events(spark):
    draw, start = random.Random(3), dt.datetime(2020, 3, 27)
    # Whole and half hours, so that bounds are met exactly, and one busy customer.
    events = [(k, draw.choice(["a", "a", "a", "b", None]), start + dt.timedelta(minutes=30 * draw.randrange(300)),
               draw.choice([None, Decimal("1.25"), Decimal("-3.10")])) for k in range(400)]
    got = earlier_activity(spark.createDataFrame(events, "id long, who string, at timestamp_ntz, paid decimal(12,2)"),
                           "id", "who", "at", "paid", 2).collect()
    want = {}
    for k, who, at, _ in events:
        before = [paid or 0 for other, name, then, paid in events
                  if name == who and at - dt.timedelta(days=2) <= then < at]
        want[k] = (k, who, at, *((len(before), sum(before)) if who else (None, None)))
    assert {r.id: tuple(r) for r in got} == want and len(got) == len(events)
