"""Write-once publishing: new versions replace old ones for readers, steps are written once."""

from __future__ import annotations

import os
import tempfile

from quartier.plans import mllib_runs
from quartier.sources import folders


def test_publish_then_latest(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    first = folders.publish(spark.range(3), f"{root}/t")
    second = folders.publish(spark.range(5), f"{root}/t")
    assert first != second
    assert folders.latest(spark, f"{root}/t") == second
    assert folders.read_latest(spark, f"{root}/t").count() == 5
    assert os.path.isdir(first)


def test_write_step_reuses_a_complete_attempt(spark):
    root = tempfile.mkdtemp(prefix="steps-")
    a = folders.write_step(spark.range(2), f"{root}/s", 0)
    b = folders.write_step(spark.range(7), f"{root}/s", 0)
    assert a == b
    folders.write_step(spark.range(1), f"{root}/s", 1)
    assert folders.read_steps(spark, f"{root}/s").count() == 3


def test_point_layers_replace_rather_than_append(spark, small_tables):
    root = tempfile.mkdtemp(prefix="layers-")
    first = {r["layer"]: r["rows"] for r in mllib_runs.write_point_layers(spark, small_tables, root).collect()}
    second = {r["layer"]: r["rows"] for r in mllib_runs.write_point_layers(spark, small_tables, root).collect()}
    assert first == second
    assert set(first) == {"cluster", "room_type", "license"}
    for name, rows in second.items():
        assert folders.read_latest(spark, f"{root}/layers/{name}").count() == rows
