"""Text rendering of typed values, checked against Python's own formatting."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cellforge.functions.render import render_columns

ROWS = st.lists(st.tuples(
    st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=2,
                                     allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))),
    st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 1, 1))),
    st.one_of(st.none(), st.integers(min_value=-2**62, max_value=2**62)),
    st.one_of(st.none(), st.text(max_size=5))),
    min_size=1, max_size=20)


def expected(value, kind):
    if value is None:
        return "NULL"
    if kind == "decimal":
        q = decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
        return f"{abs(q) if q == 0 else q:f}"  # a decimal zero has no sign
    if kind == "timestamp":
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if kind == "date":
        return value.strftime("%Y-%m-%d")
    return str(value)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_values_render_like_a_dump(spark, rows):
    df = spark.createDataFrame(rows, "d decimal(18,2), t timestamp_ntz, a date, i long, s string")
    got = [tuple(r) for r in render_columns(df).collect()]
    kinds = ["decimal", "timestamp", "date", "int", "text"]
    assert got == [tuple(expected(v, k) for v, k in zip(row, kinds)) for row in rows]


def test_null_token_can_be_kept_as_null(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert render_columns(df, null_token=None).collect()[0] == (None, "x")
    assert render_columns(df.select(F.lit(None).cast("int").alias("n"))).collect()[0][0] == "NULL"
