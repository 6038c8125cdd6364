"""Feature preparation: scaling rules, row preservation and required columns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quartier.operators.features import assemble, check_required
from quartier.plans.context import LISTING_FEATURES, MarketJob


def test_scaling_constant_and_single_row(spark):
    df = spark.createDataFrame([(1, [1.0, 7.0]), (2, [2.0, 7.0]), (3, [3.0, 7.0])], "id long, features array<double>")
    from quartier.operators.features import feature_stats, scale_expression

    row = feature_stats(df, "features", 2).first()
    means = [row["mean_0"], row["mean_1"]]
    stds = [row["std_0"], row["std_1"]]
    scaled = df.select("id", scale_expression("features", means, stds).alias("s")).orderBy("id").collect()
    assert [list(r["s"]) for r in scaled] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    one = spark.createDataFrame([(1, [5.0, 2.0])], "id long, features array<double>")
    row = feature_stats(one, "features", 2).first()
    assert row["std_0"] is None
    scaled = one.select(scale_expression("features", [row["mean_0"], row["mean_1"]], [row["std_0"], row["std_1"]]))
    assert list(scaled.first()[0]) == [0.0, 0.0]


def test_missing_columns_named_in_one_error(spark):
    df = spark.createDataFrame([(1, "x")], "id long, name string")
    with pytest.raises(ValueError) as err:
        check_required(df, LISTING_FEATURES)
    message = str(err.value)
    for column in ("price", "license", "host_since", "latitude", "availability_365"):
        assert column in message


def test_prepared_market_keeps_every_row_and_scales_to_unit_variance(spark, small_tables):
    job = MarketJob(spark, small_tables)
    prepared = job.prepared
    assert prepared.df.count() == job.market.count() == prepared.rows
    scaled = np.array([r[0] for r in prepared.df.select("scaled_features").collect()])
    raw = np.array([r[0] for r in prepared.df.select("features").collect()])
    for s in range(scaled.shape[1]):
        if raw[:, s].std() > 0:
            assert abs(scaled[:, s].mean()) < 1e-9
            assert abs(scaled[:, s].std(ddof=1) - 1.0) < 1e-9
        else:
            assert np.all(scaled[:, s] == 0)
    assert not np.isnan(raw).any()


def test_odd_rows_prepare_without_errors(spark, data_root):
    job = MarketJob(spark, f"{data_root}/odd")
    rows = job.prepared.df.select("id", "price", "license", "host_since_days").collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(r["license"] in (0, 1) for r in rows)


def test_assemble_uses_configured_order(spark):
    as_of = dt.date(2025, 1, 1)
    cols = {f: 1.0 for f in LISTING_FEATURES if f not in ("price", "license", "host_since_days")}
    row = dict(id=1, price="$10.00", license="Exempt", host_since="2024-12-31", **cols)
    schema = "id long, price string, license string, host_since string, " + ", ".join(
        f"{c} double" for c in cols
    )
    df = spark.createDataFrame([tuple(row[c] for c in ["id", "price", "license", "host_since", *cols])], schema)
    vec = assemble(df, LISTING_FEATURES, as_of).first()["features"]
    assert vec[LISTING_FEATURES.index("price")] == 10.0
    assert vec[LISTING_FEATURES.index("license")] == 0.0
    assert vec[LISTING_FEATURES.index("host_since_days")] == 1.0
