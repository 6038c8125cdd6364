"""Jobs on markets small enough to work out by hand; all listings are made up."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import pytest

from quartier.operators import reports
from quartier.plans import market, mllib_runs, segments
from quartier.session import table_root


@pytest.fixture
def tables(spark, small_tables, tmp_path):
    """Writes one scrape of listings, given as dicts of the columns that matter, beside the run settings."""
    schema = spark.read.parquet(f"{small_tables}/listings.parquet").schema
    usual = {"scrape_id": 1, "scraped_at": dt.datetime(2026, 6, 1), "host_id": 1, "neighbourhood": "North", "license": "Exempt",
             "number_of_reviews": 0, "number_of_reviews_l30d": 0, "number_of_reviews_ltm": 0}

    def write(rows, name="tables"):
        full = [tuple((usual | r).get(c) for c in schema.names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / name / "listings.parquet"))
        spark.read.parquet(f"{small_tables}/segment_runs.parquet").write.parquet(str(tmp_path / name / "segment_runs.parquet"))
        return str(tmp_path / name)
    return write


def test_raw_model_has_a_centre_for_each_of_five_places(spark, tables):
    places = [(0, 0, 3), (80, 0, 2), (-80, 0, 4), (0, 170, 1), (0, -170, 2)]
    rows = [{"id": 10 * n + i, "latitude": float(lat), "longitude": float(lon)} for n, (lat, lon, many) in enumerate(places) for i in range(many)]
    found = mllib_runs.kmeans_raw(spark, tables(rows)).collect()
    assert sorted((round(r.centre[7]), round(r.centre[8]), r.members) for r in found) == sorted(places)


def test_very_large_prices_count_like_others(spark, tables):
    """1e30 is a readable price: segments, centres and totals take it, and a mean beyond 64 bits is null."""
    folder = tables([{"id": n, "price": p} for n, p in enumerate(["1e30", "7", "8", "9", "10", "1e30"])])
    centres = {r.cluster: r.price for r in segments.centroid_profile(spark, folder).collect()}
    assert centres[0] == 1e30 and max(v for c, v in centres.items() if c) <= 10
    assert market.kpis_by_scrape(spark, folder).select("total_listings", "avg_price").first() == (6, None)
    one = spark.createDataFrame([(4e15,), (3.0,), (2.0,)], "v double").agg(reports.truncated_mean("v")).first()[0]
    assert one == int((4e15 + 5) / 3)
    assert spark.createDataFrame([(5.0,), (2.5,), (-0.5,)], "v double").agg(reports.truncated_mean("v")).first()[0] == 2


def test_kept_tables_are_found_again(spark, tables, tmp_path, monkeypatch):
    """The cluster's shared folder names one place, where a later run finds all scrapes merged and writes nothing."""
    settings = {"spark.checkpoint.dir": f"{tmp_path}/shared/"}
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: settings.get(key, default)))
    assert table_root(cluster) == table_root(cluster) == f"{tmp_path}/shared/quartier-tables"
    monkeypatch.setattr(market, "table_root", lambda spark: table_root(cluster))
    folder = tables([{"id": 1, "price": "5"}, {"id": 2, "price": "6"}])
    written = lambda: {str(p) for p in (tmp_path / "shared").rglob("_SUCCESS")}
    assert market.current_listings(spark, folder).count() == 2
    before = written()
    assert before and market.current_listings(spark, folder).count() == 2 and written() == before
