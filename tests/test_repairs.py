"""Gaps of the newest scrape, filled from earlier ones."""

from __future__ import annotations

from quartier.operators.repairs import repaired_features


def test_gaps_take_the_latest_earlier_value_and_places_move_as_one(spark):
    nan = float("nan")
    rows = [
        (1, 10, "$80.00", 48.1, 16.1, 1.0), (1, 20, "on request", 48.2, None, nan), (1, 30, None, 0.0, 0.0, 0.0),
        (2, 20, "$50.00", 48.5, 16.5, 2.0), (2, 30, "$60.00", 48.6, 16.6, nan),
        (3, 30, "NaN", 91.0, 16.0, 3.0), (3, 40, "$70.00", 48.0, 16.0, 3.0), (4, 20, "$90.00", 48.0, 16.0, 4.0),
    ]
    snaps = spark.createDataFrame(rows, "id long, scrape_id long, price string, latitude double, longitude double, reviews_per_month double")
    features = ["reviews_per_month", "price", "latitude", "longitude"]
    got = {r["id"]: tuple(r)[1:] for r in repaired_features(snaps, features, 30, None).collect()}
    assert got == {
        1: ([0.0, 80.0, 48.1, 16.1], ["latitude", "longitude", "price"], []),
        2: ([2.0, 60.0, 48.6, 16.6], ["reviews_per_month"], []),
        3: ([3.0, 0.0, 0.0, 0.0], [], ["latitude", "longitude", "price"]),
    }
