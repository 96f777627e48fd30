"""Typing rules for fiscal years, period dates, amounts and code ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordercash.functions.expressions import code_id_text, contract_amount, fiscal_year, period_date, share


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "start,due,year",
    [
        (dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1), 2023),
        (dt.datetime(2025, 1, 1), dt.datetime(2024, 2, 1), 2024),
        (None, dt.datetime(2024, 2, 1), 2024),
        (dt.datetime(2024, 2, 1), None, None),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), 2024),
    ],
)
def test_fiscal_year(spark, start, due, year):
    df = spark.createDataFrame([(start, due)], "s timestamp_ntz, d timestamp_ntz")
    assert df.select(fiscal_year("s", "d").alias("y")).collect()[0]["y"] == year


@pytest.mark.parametrize(
    "text,expected",
    [
        ("31/12/2024", dt.datetime(2024, 12, 31)),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("20240229", dt.datetime(2024, 2, 29)),
        (" 01/03/2019 10:20:30 ", dt.datetime(2019, 3, 1, 10, 20, 30)),
        ("2024-01-02 23:59:59", dt.datetime(2024, 1, 2, 23, 59, 59)),
        ("", dt.datetime(1900, 1, 1)),
        ("   ", dt.datetime(1900, 1, 1)),
        ("31/02/2024", None),
        ("0000-01-01", None),
        ("01/01/0000 10:00:00", None),
        ("0001-01-01", dt.datetime(1, 1, 1)),
        ("028/09/2025", None),
        ("2024/01/01", None),
        ("01/01/2024 25:00:00", None),
        ("01/01/2024 10:00", None),
        ("soon", None),
        (None, None),
    ],
)
def test_period_date(spark, text, expected):
    assert _one(spark, period_date(F.col("v")), "v string", text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1234,565", Decimal("1234.57")),
        ("12.5", Decimal("12.50")),
        (" 481 ", Decimal("481.00")),
        ("-3,335", Decimal("-3.34")),
        ("1 234,5", None),
        ("1.234.5", None),
        ("1e3", None),
        ("", None),
        ("12345678901.5", None),
    ],
)
def test_contract_amount(spark, text, expected):
    assert _one(spark, contract_amount(F.col("v")), "v string", text) == expected


@pytest.mark.parametrize("text,expected", [("5001", 5001), (" 5002 ", 5002), ("5OO1", None), ("", None), ("-5", None)])
def test_code_id_text(spark, text, expected):
    assert _one(spark, code_id_text(F.col("v")), "v string", text) == expected


@pytest.mark.parametrize(
    "num,den,expected",
    [("100.00", 3, "33.333333"), ("200.00", 3, "66.666667"), ("-200.00", 3, "-66.666667"),
     ("0.01", 8, "0.001250"), ("0.05", 16, "0.003125"), ("1.00", 7, "0.142857")],
)
def test_share_rounds_once_half_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(Decimal(num), den)], "n decimal(18,2), d long")
    assert df.select(share(F.col("n"), F.col("d")).alias("r")).collect()[0]["r"] == Decimal(expected)
