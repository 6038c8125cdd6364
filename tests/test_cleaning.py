"""Cleaning of currency, licence and host-start text, on rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quartier.functions.cleaning import clean_price, host_since_days, not_exempt_flag, zero_fill

AS_OF = dt.date(2025, 1, 1)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,250.00", 1250.0), ("-$5.00", -5.0), ("1.250,00", 1.25), ("€50", None), ("$", None),
        ("NaN", "nan"), (None, None), ("  $64.00  ", 64.0), ("$ 120.00", 120.0), ("85", 85.0),
        ("USD 95", None), ("on request", None), ("", None), ("1e3", 1000.0), ("+7", 7.0),
        (".5", 0.5), ("12d", None), ("Infinity", None), ("1.2.3", None),
    ],
)
def test_clean_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "p string").select(clean_price("p")).first()[0]
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


@pytest.mark.parametrize(
    "text, flag",
    [("Exempt", 0), ("exempt", 1), ("EXEMPT", 1), (" Exempt", 1), ("REG/1", 1), (None, 1), ("", 1)],
)
def test_exempt_flag(spark, text, flag):
    assert spark.createDataFrame([(text,)], "l string").select(not_exempt_flag("l")).first()[0] == flag


@pytest.mark.parametrize(
    "text, days",
    [
        ("2024-12-31", 1), ("2024-02-29", 307), ("2025-01-11", -10), ("2024", 366), ("2024-03", 306),
        ("2024-3-5", 302), (" 2024-12-31", 1), ("2023-02-29", None), ("05/03/2024", None),
        (None, None), ("", None), ("unknown", None), ("2024-13-01", None), ("24-01-01", None),
    ],
)
def test_host_since_days(spark, text, days):
    got = spark.createDataFrame([(text,)], "h string").select(host_since_days("h", AS_OF)).first()[0]
    assert got == days


def test_zero_fill_replaces_null_and_nan(spark):
    rows = spark.createDataFrame([(1.5,), (None,), (float("nan"),)], "x double").select(zero_fill("x")).collect()
    assert [r[0] for r in rows] == [1.5, 0.0, 0.0]


def test_unreadable_values_never_fail_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("garbage", "x", "9999-99-99")], "p string, l string, h string")
    row = df.select(clean_price("p"), not_exempt_flag("l"), host_since_days("h", AS_OF)).first()
    assert tuple(row) == (None, 1, None)
    assert F is not None
