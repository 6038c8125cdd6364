"""Exact medians, saved models, and what the jobs that follow scrapes promise."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from quartier.operators import reports
from quartier.operators.medians import group_medians
from quartier.plans import monitoring, segments
from quartier.sources.models import FixedModel, load_model, save_model
from quartier.sources.tables import read_listings


def test_medians_of_any_group(spark):
    """Even and odd sizes, a frequent value, one row, missing values and a group without any."""
    rng = random.Random(2)
    groups = {0: [rng.gauss(0, 1) for _ in range(1001)], 1: [rng.random() for _ in range(400)], 2: [7.5] * 5000 + [1.0, 9.0],
              3: [3.25], 4: [1.0, 2.0], 5: [2.0, 2.0, 4.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(1, None), (6, None)]
    rng.shuffle(rows)
    got = group_medians(spark.createDataFrame(rows, "g int, v double").repartition(5), ["g"], "v").collect()
    assert {r.g: (r.rows, r.median) for r in got} == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_a_model_is_loaded_as_it_was_saved(spark, tmp_path):
    model = FixedModel(("a", "b"), dt.date(2026, 7, 1), [0.1, 1 / 3], [1e-300, 2.5], [[0.1 + 0.2, -1e22], [0.0, 5.0]])
    save_model(spark, FixedModel(("a",), None, [0.0], [1.0], [[1.0]]), str(tmp_path))
    assert load_model(spark, str(tmp_path)).as_of is None
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model


def test_agreement_in_groups_equals_agreement_of_each(spark):
    """One group is a single row, one has equal labels throughout, where the index is undefined."""
    rng = random.Random(4)
    rows = [(g, rng.randrange(3), rng.randrange(4)) for g in (1, 2) for _ in range(60)] + [(3, 0, 1)] + [(4, 1, 1)] * 5
    pairs = spark.createDataFrame(rows, "g int, a int, b int")
    got = {r.g: (r.rows, r.ari) for r in reports.adjusted_rand_index_by(pairs, "g").collect()}
    for g in (1, 2):
        one = reports.adjusted_rand_index(pairs.where(F.col("g") == g)).first()
        assert got[g][0] == one.rows and abs(got[g][1] - one.ari) < 1e-12
    assert got[3] == (1, None) and got[4] == (5, None)


def test_a_later_scrape_leaves_the_earlier_figures(spark, small_tables, tmp_path):
    now = {r.scrape_id: r for r in monitoring.monitor_saved_model(spark, small_tables, str(tmp_path / "model")).collect()}
    first, last = min(now), max(now)
    assert abs(now[first].agreement - 1) < 1e-12
    fitted = segments.segment_each_scrape(spark, small_tables).where(F.col("scrape_id") == first)
    assert abs(now[first].median_distance - statistics.median(r.distance for r in fitted.collect())) < 1e-9
    tables = tmp_path / "earlier"
    read_listings(spark, small_tables).where(F.col("scrape_id") < last).write.parquet(str(tables / "listings.parquet"))
    spark.read.parquet(f"{small_tables}/segment_runs.parquet").write.parquet(str(tables / "segment_runs.parquet"))
    before = monitoring.monitor_saved_model(spark, str(tables), str(tmp_path / "other")).collect()
    rounded = lambda r: (r.scrape_id, r.rows, round(r.median_distance, 9), None if r.agreement is None else round(r.agreement, 9))
    assert sorted(map(rounded, before)) == sorted(rounded(r) for s, r in now.items() if s != last)


def test_labels_of_a_saved_model_equal_those_of_a_new_fit(spark, small_tables, tmp_path):
    from quartier.plans.context import fit_market_model

    save_model(spark, fit_market_model(spark, small_tables), str(tmp_path))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(segments.segment_transitions(spark, small_tables, str(tmp_path))) == rows(segments.segment_transitions(spark, small_tables))
