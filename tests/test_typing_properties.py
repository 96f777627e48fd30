"""Text typing agrees with a plain Python reading of the same rules on generated texts."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordercash.functions.expressions import contract_amount, period_date

LAYOUTS = (
    (re.compile(r"(\d{2})/(\d{2})/(\d{4})"), (3, 2, 1)),
    (re.compile(r"(\d{4})-(\d{2})-(\d{2})"), (1, 2, 3)),
    (re.compile(r"(\d{4})(\d{2})(\d{2})"), (1, 2, 3)),
)


def python_period_date(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if t == "":
        return dt.datetime(1900, 1, 1)
    date_part, _, time_part = t.partition(" ")
    clock = (0, 0, 0)
    if time_part:
        m = re.fullmatch(r"(\d{2}):(\d{2}):(\d{2})", time_part)
        if not m:
            return None
        clock = tuple(int(x) for x in m.groups())
    for pattern, order in LAYOUTS:
        m = pattern.fullmatch(date_part)
        if m:
            y, mo, d = (int(m.group(i)) for i in order)
            try:
                return dt.datetime(y, mo, d, *clock)
            except ValueError:
                return None
    return None


def python_amount(text):
    t = text.strip(" \t\n\r\f\v").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e10") else None


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
four = st.integers(0, 9999).map(lambda n: f"{n:04d}")
clock = st.one_of(st.just(""), st.tuples(two, two, two).map(lambda p: " " + ":".join(p)))
pad = st.sampled_from(["", " ", "  ", "\t"])
date_texts = st.one_of(
    st.tuples(pad, two, two, four, clock, pad).map(lambda p: f"{p[0]}{p[1]}/{p[2]}/{p[3]}{p[4]}{p[5]}"),
    st.tuples(pad, four, two, two, clock, pad).map(lambda p: f"{p[0]}{p[1]}-{p[2]}-{p[3]}{p[4]}{p[5]}"),
    st.tuples(pad, four, two, two, clock, pad).map(lambda p: f"{p[0]}{p[1]}{p[2]}{p[3]}{p[4]}{p[5]}"),
    st.text(alphabet="0123456789/- :x", max_size=20),
)
amount_texts = st.one_of(
    st.decimals(min_value=-10**11, max_value=10**11, places=3, allow_nan=False).map(str),
    st.tuples(pad, st.integers(0, 10**9), st.sampled_from([",", "."]), st.integers(0, 999), pad).map(
        lambda p: f"{p[0]}{p[1]}{p[2]}{p[3]}{p[4]}"),
    st.text(alphabet="0123456789,. -+e", max_size=14),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_period_date_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", period_date(F.col("v")).alias("d"))
    for r in rows.collect():
        assert r["d"] == python_period_date(r["v"]), r["v"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_contract_amount_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", contract_amount(F.col("v")).alias("a"))
    for r in rows.collect():
        assert r["a"] == python_amount(r["v"]), r["v"]
